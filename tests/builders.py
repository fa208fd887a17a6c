"""Hand-written response records for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from cratedig.sources.tables import RESPONSES

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def responses_df(spark, rows):
    """rows: dicts with endpoint, resource_id, status, body (str or JSON-able) and optional
    response_id, crawl_id, minutes (request time offset), attempts, error, landed_minutes."""
    out = []
    for i, r in enumerate(rows):
        body = r.get("body")
        if body is not None and not isinstance(body, str):
            body = json.dumps(body)
        minutes = r.get("minutes", i)
        out.append((
            r.get("response_id", 1000 + i), r.get("crawl_id", 1), r["endpoint"], r.get("resource_id"),
            T0 + dt.timedelta(minutes=minutes),
            T0 + dt.timedelta(minutes=r.get("landed_minutes", minutes + 1)),
            r.get("attempts", 1), r.get("status", 200), r.get("error"), body,
        ))
    return spark.createDataFrame(out, RESPONSES)


def track(tid, album, duration, popularity, number, artists):
    return {"id": tid, "name": f"Track {tid}", "duration_ms": duration, "popularity": popularity,
            "track_number": number, "artists": [{"id": "ar_" + a, "name": a} for a in artists],
            "album": {"id": album["id"], "name": album["name"], "album_type": "album",
                      "release_date": album["release_date"], "total_tracks": len(album["tracks"])}}


def album(aid, name, release_date, popularity, artists, tracks):
    return {"id": aid, "name": name, "type": "album", "album_type": "album",
            "release_date": release_date, "popularity": popularity,
            "artists": [{"id": "ar_" + a, "name": a} for a in artists],
            "tracks": {"items": [{"id": t} for t in tracks], "total": len(tracks)}}
