"""Long listings, document histories and merged schemas on made-up responses."""

import datetime as dt
import json

from builders import T0, responses_df

from cratedig.operators import history, listings
from cratedig.operators.responses import current_documents, with_outcome
from cratedig.sources.tables import LISTING_PAGES


def album_page(name, tracks, link):
    return {"endpoint": "albums", "resource_id": name, "body": {"id": name, "tracks": {"items": [{"id": t} for t in tracks], "next": link}}}


def pages_df(spark, rows):
    """rows: album, followed link, track ids, next link, and optionally status."""
    return with_outcome(spark.createDataFrame([
        (i, 1, "albums", album, url, T0 + dt.timedelta(minutes=i), T0, 1, (*status, 200)[0], None,
         json.dumps({"items": [{"id": t} for t in tracks], "next": link}))
        for i, (album, url, tracks, link, *status) in enumerate(rows)], LISTING_PAGES))


def test_listings_follow_links_through_chains_gaps_and_cycles(spark):
    current = current_documents(with_outcome(responses_df(spark, [
        album_page("chain", ["c0"], "u1"), album_page("gap", ["g0", "g1"], "u1"), album_page("cycle", ["y0"], "u1"),
        album_page("single", ["s0"], None), album_page("empty", [], "u1"), album_page("blank", ["b0"], "")])))
    rows = [("chain", f"u{i}", [f"c{i}"], f"u{i + 1}" if i < 1000 else None) for i in range(1, 1001)]
    rows += [("gap", "u1", ["g2"], "u2"), ("gap", "u2", ["lost"], None, 500), ("gap", "u3", ["lost"], None),
             ("cycle", "u1", ["old"], None), ("cycle", "u1", ["y1", "y1"], "u2"), ("cycle", "u2", ["y2"], "u1"),
             ("empty", "u1", [], "u2"), ("empty", "u2", ["e0"], None)]
    found = listings.album_listing_pages(current, pages_df(spark, rows).repartition(3)).collect()
    got = {}
    for r in sorted(found, key=lambda r: r.position):
        got.setdefault((r.resource_id, r.complete), []).append((r.position, r.track_id))
    expected = {("chain", True): [f"c{i}" for i in range(1001)], ("gap", False): ["g0", "g1", "g2"], ("cycle", False): ["y0", "y1", "y1", "y2"],
                ("single", True): ["s0"], ("empty", True): ["e0"], ("blank", True): ["b0"]}
    assert got == {key: list(enumerate(tracks)) for key, tracks in expected.items()}


def test_a_playlist_snapshot_starts_at_the_latest_first_page(spark):
    def page(i, crawl, url, tracks, link):
        items = [{"item": {"id": t, "album": {"id": "al"}}} if t else {"item": None} for t in tracks]
        return (i, crawl, "playlists", "p", url, T0 + dt.timedelta(minutes=i), T0, 1, 200, None, json.dumps({"items": items, "next": link}))

    short = responses_df(spark, [{"endpoint": "playlists", "resource_id": "p", "crawl_id": crawl, "minutes": 5, "body": {"items": [{"item": {"id": "short"}}]}}
                                 for crawl in (1, 2)])
    pages = spark.createDataFrame([page(9, 1, None, ["a", None], "u1"), page(3, 2, None, ["old"], "u1"), page(10, 1, "u1", ["b"], None),
                                   page(11, 2, "u1", ["other crawl"], None)], LISTING_PAGES)
    got = listings.playlist_pages_merged(with_outcome(short), with_outcome(pages)).orderBy("crawl_id", "position").collect()
    assert [(r.crawl_id, r.position, r.track_id, r.album_id, r.complete) for r in got] == [
        (1, 0, "a", "al", True), (1, 2, "b", "al", True), (2, 0, "short", None, True)]


def test_a_body_that_returns_starts_a_new_version(spark):
    bodies = ["a", "a", None, "b", "b", "a", "a", "a"]
    rows = [{"endpoint": "albums", "resource_id": "x", "minutes": 700 * i, "status": 200 if b else 500, "body": {"v": b}} for i, b in enumerate(bodies)]
    rows += [{**rows[4], "response_id": 1004}, {"endpoint": "tracks", "resource_id": "x", "body": {"v": "z"}}]
    labelled = with_outcome(responses_df(spark, rows))
    got = [(r.endpoint, r.version, r.response_id, r.valid_to is None, r.responses, json.loads(r.body)["v"])
           for r in history.document_history(labelled.repartition(4)).orderBy("endpoint", "version").collect()]
    assert got == [("albums", 1, 1000, False, 2, "a"), ("albums", 2, 1003, False, 2, "b"), ("albums", 3, 1005, True, 3, "a"),
                   ("tracks", 1, 1009, True, 1, "z")]


DOCUMENTS = [
    {"id": 1, "a.b": "x", 'q"`': True, "never": None, "none": [], "nulls": [None], "mixed": 1, "deep": {"n": 1, "gone": {}}, "list": [{"k": 1}, {"k": 2.5}]},
    {"id": 2, "a": {"b": 3}, "never": None, "none": [], "mixed": {"below": 1}, "deep": {"n": 2.5}, "list": [], "hollow": {}, "hollows": [{}]},
    {"id": 3, "mixed": "one", "deep": None, "list": None},
]
