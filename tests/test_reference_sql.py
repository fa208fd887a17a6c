"""Each job against its DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from cratedig.operators.sql import reference_sql
from cratedig.streaming import landing as streams

TABLES = ["catalog_responses", "fetch_attempts", "playlist_submissions", "crawl_runs", "listing_pages"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_documents_match_the_batch_reference(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW catalog_responses AS SELECT * FROM read_parquet('{path}/catalog_responses.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    assert _rows(streams.current_documents_stream(spark, path).collect()) == _rows(con.execute(reference_sql("batch_documents")).fetchall())
