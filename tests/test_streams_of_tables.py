"""Streams over a response table that is a folder of files (all records are made up for the tests)."""

import os

import pytest

from cratedig.streaming import landing as streams
from tests.builders import responses_df

STREAMS = {
    "current_documents_stream": 2,
    "dead_letter_stream": 1,
    "outcome_counts_stream": 2,
    "hourly_outcomes_watermarked": 3,
    "response_stream_landing": 4,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two usable albums, one of them answered twice, and a failed one, in four files."""
    rows = [{"endpoint": "albums", "resource_id": name, "body": {"id": name}, "minutes": at} for name, at in (("a", 0), ("b", 300), ("a", 600))]
    rows.append({"endpoint": "albums", "resource_id": "c", "status": 404, "minutes": 5})
    path = str(tmp_path_factory.mktemp("landing"))
    responses_df(spark, rows).repartition(4, "response_id").write.option("maxRecordsPerFile", 1).parquet(os.path.join(path, "catalog_responses.parquet"))
    return path


@pytest.mark.parametrize("name", STREAMS)
def test_a_table_of_several_files_is_streamed_whole(spark, folder, name):
    assert getattr(streams, name)(spark, folder).count() == STREAMS[name]
