"""Playlist references as teams submit them.

A catalog id is exactly 22 characters of base62 (0-9, A-Z, a-z) and case
matters.  Three forms are accepted, with case-sensitive prefixes:

- a bare id: ``ID``
- a catalog URI: ``catalog:playlist:ID``
- a web link: ``https://open.musiccat.example/playlist/ID``, optionally
  followed by ``?`` and a query string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = "[0-9A-Za-z]{22}"
URI_PREFIX = "catalog:playlist:"
LINK_PREFIX = "https://open.musiccat.example/playlist/"

_FORMS = (
    "(?s)^(?:(" + ID_PATTERN + ")"
    "|catalog:playlist:(" + ID_PATTERN + ")"
    "|https://open\\.musiccat\\.example/playlist/(" + ID_PATTERN + ")(?:\\?.*)?)\\z"
)


def clean_ref(raw: Column) -> Column:
    """The submitted playlist reference without surrounding spaces and tabs."""
    return F.btrim(raw, F.lit(" \t"))


def playlist_id_of(ref: Column) -> Column:
    """The playlist id in an accepted reference form, else NULL."""
    groups = [F.regexp_extract(ref, _FORMS, i) for i in (1, 2, 3)]
    found = F.concat(*groups)
    return F.when(ref.rlike(_FORMS), found)


def ref_verdict(raw: Column, ref: Column) -> Column:
    """null_ref, empty_ref, bad_ref, or NULL for a reference that names a playlist."""
    return (
        F.when(raw.isNull(), F.lit("null_ref"))
        .when(ref == "", F.lit("empty_ref"))
        .when(~ref.rlike(_FORMS), F.lit("bad_ref"))
    )
