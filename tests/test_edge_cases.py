"""Outcome labels, page verdicts, strict JSON typing, dates and references."""

import pytest
from pyspark.sql import functions as F

from builders import responses_df
from cratedig.functions.dates import date_class, release_year
from cratedig.functions.refs import clean_ref, playlist_id_of
from cratedig.functions.text import normalise_name
from cratedig.operators import crawl, documents, playlists
from cratedig.plans.catalog import Catalog

# Made-up status and body pairs, including deliberately broken JSON.
OUTCOME_CASES = [
    (None, '{"a":1}', "io_error"),
    (429, '{"a":1}', "rate_limited"),
    (404, '{"a":1}', "http_error"),
    (503, "<html>busy</html>", "http_error"),
    (200, None, "empty"),
    (200, "", "empty"),
    (200, " \n\t ", "empty"),
    (200, "{}", "empty"),
    (200, " { } ", "empty"),
    (200, "[]", "empty"),
    (200, "5", "empty"),
    (200, "null", "empty"),
    (200, '"text"', "empty"),
    (200, "true", "empty"),
    (200, "{bad", "malformed"),
    (200, '{"id": "x", "name": "trunc', "malformed"),
    (200, '[{"a":1}]', "malformed"),
    (200, '{"a": 1} trailing', "malformed"),
    (200, '  {"a": 1}\n', "ok"),
    (204, '{"a": 1}', "ok"),
]


def test_outcomes(spark):
    rows = [{"endpoint": "albums", "resource_id": f"r{i}", "status": s, "body": b}
            for i, (s, b, _) in enumerate(OUTCOME_CASES)]
    got = {r.resource_id: r.outcome for r in Catalog.from_raw(responses_df(spark, rows)).outcomes.collect()}
    assert got == {f"r{i}": want for i, (_, _, want) in enumerate(OUTCOME_CASES)}


def test_copies_count_once(spark):
    rows = [{"endpoint": "albums", "resource_id": "a", "body": {"id": "a"}, "response_id": 7},
            {"endpoint": "albums", "resource_id": "a", "body": {"id": "a"}, "response_id": 7, "minutes": 0}]
    cat = Catalog.from_raw(responses_df(spark, rows[:1] + [dict(rows[0])]))
    assert cat.outcomes.count() == 1
    assert cat.current.collect()[0].versions == 1


def test_failed_response_never_replaces_good(spark):
    rows = [{"endpoint": "albums", "resource_id": "a", "body": {"id": "a", "name": "old"}, "minutes": 1},
            {"endpoint": "albums", "resource_id": "a", "body": {"id": "a", "name": "new"}, "minutes": 2},
            {"endpoint": "albums", "resource_id": "a", "status": 500, "body": "x", "minutes": 3},
            {"endpoint": "albums", "resource_id": "a", "body": "{}", "minutes": 4}]
    cur = Catalog.from_raw(responses_df(spark, rows)).album_docs.collect()
    assert [(r.album_name) for r in cur] == ["new"]


PAGES = {
    "pl_missing": ({"total": 0}, "missing_items", None, None),
    "pl_null": ({"items": None}, "null_items", None, None),
    "pl_scalar": ({"items": 5}, "not_array", None, None),
    "pl_object": ({"items": {"a": 1}}, "not_array", None, None),
    "pl_empty": ({"items": []}, "empty_items", 0, 0),
    "pl_none": ({"items": [{"item": None}, {}, 3]}, "no_tracks", 3, 0),
    "pl_ok": ({"items": [{"item": {}}, {"item": None}]}, "ok", 2, 1),
}


def test_page_verdicts(spark):
    rows = [{"endpoint": "playlists", "resource_id": k, "body": v[0]} for k, v in PAGES.items()]
    rows.append({"endpoint": "playlists", "resource_id": "pl_404", "status": 404, "body": "{}"})
    cat = Catalog.from_raw(responses_df(spark, rows))
    got = {r.playlist_id: (r.verdict, r.entries, r.usable) for r in cat.checks.collect()}
    want = {k: v[1:] for k, v in PAGES.items()}
    want["pl_404"] = ("fetch_failed", None, None)
    assert got == want
    kinds = {(r.playlist_id, r.position): (r.kind, r.reason)
             for r in playlists.json_array_rows(cat.pages).collect()}
    assert kinds[("pl_none", 2)] == ("other", None)
    assert kinds[("pl_none", 0)] == ("null_item", None)
    assert kinds[("pl_ok", 0)] == ("track", None)
    assert kinds[("pl_missing", None)] == (None, "missing_items")
    empty_item = cat.playlist_tracks.collect()
    assert len(empty_item) == 1 and empty_item[0].track_id is None


def test_strict_types(spark):
    body = {"id": 5, "name": "Real", "total_tracks": "12", "popularity": 7.0,
            "release_date": "1999", "artists": {"name": "x"}, "tracks": {"items": [], "next": ""}}
    cat = Catalog.from_raw(responses_df(spark, [{"endpoint": "albums", "resource_id": "a", "body": body}]))
    row = documents.album_documents(cat.current).collect()[0]
    assert row.album_id is None and row.album_name == "Real"
    assert row.total_tracks is None and row.popularity is None
    assert row.main_artist_name is None and row.artist_count is None
    assert row.listed_tracks == 0 and row.next_page == ""
    assert cat.album_tracks.count() == 0


@pytest.mark.parametrize("text,cls,year", [
    ("2020-03-04", "day", 2020), ("1999-07", "month", 1999), ("1999", "year", 1999),
    ("0000", "zero_year", None), ("0000-01-01", "zero_year", None), ("2021-02-30", "invalid", None),
    ("2020-13", "invalid", None), ("", "empty", None), (None, "null", None),
    (" 1999", "invalid", None), ("99", "invalid", None), ("2024-02-29", "day", 2024),
])
def test_release_dates(spark, text, cls, year):
    row = spark.createDataFrame([(text,)], "d string").select(
        date_class(F.col("d")).alias("c"), release_year(F.col("d")).alias("y")).collect()[0]
    assert (row.c, row.y) == (cls, year)


ID = "AbCdEfGhIjKlMnOpQrStUv"


@pytest.mark.parametrize("ref,want", [
    (ID, ID), (" \t" + ID + "  ", ID), ("catalog:playlist:" + ID, ID),
    ("https://open.musiccat.example/playlist/" + ID, ID),
    ("https://open.musiccat.example/playlist/" + ID + "?si=abc", ID),
    ("https://open.musiccat.example/album/" + ID, None),
    ("https://open.musiccat.example/PLAYLIST/" + ID, None),
    (ID[:-1], None), ("Catalog:playlist:" + ID, None), ("", None),
])
def test_playlist_refs(spark, ref, want):
    row = spark.createDataFrame([(ref,)], "r string").select(
        playlist_id_of(clean_ref(F.col("r"))).alias("p")).collect()[0]
    assert row.p == want


def test_submission_duplicates(spark):
    import datetime as dt

    t = dt.datetime(2026, 6, 1)
    subs = spark.createDataFrame([
        (1, 10, ID, "a", t), (2, 10, "catalog:playlist:" + ID, "a", t + dt.timedelta(hours=1)),
        (3, 11, ID, "b", t), (4, 10, None, "c", t), (5, 10, "  ", None, t), (6, 10, "nope", "c", t),
    ], "submission_id bigint, crawl_id bigint, playlist_ref string, submitted_by string, submitted_at timestamp")
    got = {r.submission_id: (r.verdict, r.playlist_id) for r in crawl.submission_validation(subs).collect()}
    assert got == {1: ("ok", ID), 2: ("duplicate", ID), 3: ("ok", ID), 4: ("null_ref", None),
                   5: ("empty_ref", None), 6: ("bad_ref", None)}


def test_name_normalisation():
    assert normalise_name("  Ｈｅｌｌｏ   World ") == "hello world"
    assert normalise_name("STRASSE") == normalise_name("straße")
    assert normalise_name("Song - Remastered") == "song - remastered"


def test_json_documents_declared_and_inferred(spark):
    # Made-up documents with a field missing from one and a nested array.
    df = spark.createDataFrame([('{"id": "a", "n": 1, "xs": [{"k": "p"}]}',), ('{"id": "b"}',), ("{bad",)],
                               "body string")
    declared = documents.json_documents(df, schema="id string, n bigint").select("doc.id", "doc.n").collect()
    assert [tuple(r) for r in declared] == [("a", 1), ("b", None), (None, None)]
    inferred = documents.json_documents(df)
    rows = inferred.select("doc.id", "doc.n", F.col("doc.xs")[0]["k"].alias("k")).collect()
    assert [tuple(r) for r in rows] == [("a", 1, "p"), ("b", None, None), (None, None, None)]


def test_all_failed_batch_keeps_its_schema(spark):
    rows = [{"endpoint": "albums", "resource_id": "a", "status": 500, "body": "x"}]
    cat = Catalog.from_raw(responses_df(spark, rows))
    docs = cat.album_docs
    assert docs.count() == 0
    assert docs.columns == documents.ALBUM_COLUMNS


def test_needed_but_never_requested_is_missing(spark):
    # Made-up album listing a track that was never requested.
    body = {"id": "a", "tracks": {"items": [{"id": "t_never"}]}}
    cat = Catalog.from_raw(responses_df(spark, [{"endpoint": "albums", "resource_id": "a", "body": body}]))
    dead = [(r.endpoint, r.resource_id, r.outcome, r.failures) for r in cat.dead_letters.collect()]
    assert dead == [("tracks", "t_never", "missing", 0)]


def test_counts_with_null_track_ids_and_ties(spark):
    from cratedig.operators import rankings

    rows = [("a0", "Zero", "t1"), ("a0", "Zero", None)]
    rows += [(f"a{i}", f"Album {i}", f"t{i}") for i in range(6, 0, -1)]
    cols = "album_id string, album_name string, track_id string"
    tracks = spark.createDataFrame(rows, cols).withColumn("popularity", F.lit(None).cast("bigint"))
    counts = {r.album_id: r["count"] for r in rankings.album_track_counts(tracks).collect()}
    top = [(r.album_id, r.track_count) for r in rankings.top_albums(tracks).collect()]
    assert counts["a0"] == 2
    assert top == [("a0", 1), ("a1", 1), ("a2", 1), ("a3", 1), ("a4", 1)]
