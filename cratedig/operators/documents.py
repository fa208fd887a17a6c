"""Flat, typed rows from current album and track documents.

The declared document schemas below list each output column with its JSON
path and type.  Reads are strict (see :mod:`cratedig.functions.json`): a value
of another JSON type is NULL and leaves the rest of the row intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions.json import array, first_name, read_fields
from cratedig.operators.responses import documents_of
from cratedig.operators.structure import merged_schema, read_as

# Album document: column, JSON path, type.
ALBUM_FIELDS = [
    ("album_id", "$.id", "string"),
    ("album_name", "$.name", "string"),
    ("type", "$.type", "string"),
    ("album_type", "$.album_type", "string"),
    ("release_date", "$.release_date", "string"),
    ("total_tracks", "$.total_tracks", "bigint"),
    ("popularity", "$.popularity", "bigint"),
]

# Track document, and the track object embedded in playlist entries.
TRACK_FIELDS = [
    ("track_id", "$.id", "string"),
    ("track_name", "$.name", "string"),
    ("duration_ms", "$.duration_ms", "bigint"),
    ("popularity", "$.popularity", "bigint"),
    ("track_number", "$.track_number", "bigint"),
    ("explicit", "$.explicit", "boolean"),
    ("album_id", "$.album.id", "string"),
    ("album_name", "$.album.name", "string"),
]

ALBUM_COLUMNS = ["resource_id", "album_id", "album_name", "type", "album_type", "release_date",
                 "total_tracks", "popularity", "main_artist_name", "artist_count",
                 "listed_tracks", "next_page"]

TRACK_COLUMNS = ["resource_id", "track_id", "track_name", "duration_ms", "popularity",
                 "track_number", "explicit", "album_id", "album_name", "main_artist_name",
                 "artist_count"]


def count_of(doc: Column, path: str) -> Column:
    """Number of elements of the array at ``path``; NULL when it is not an array."""
    items = array(doc, path)
    return F.when(items.isNotNull(), F.size(items).cast("bigint"))


def album_fields(doc: Column) -> list[Column]:
    return read_fields(doc, ALBUM_FIELDS) + [
        first_name(doc, "$.artists").alias("main_artist_name"),
        count_of(doc, "$.artists").alias("artist_count"),
        count_of(doc, "$.tracks.items").alias("listed_tracks"),
        read_fields(doc, [("next_page", "$.tracks.next", "string")])[0],
    ]


def track_fields(doc: Column) -> list[Column]:
    return read_fields(doc, TRACK_FIELDS) + [
        first_name(doc, "$.artists").alias("main_artist_name"),
        count_of(doc, "$.artists").alias("artist_count"),
    ]


def album_documents(current: DataFrame) -> DataFrame:
    """One typed row per current album document."""
    docs = documents_of(current, "albums")
    return docs.select("resource_id", *album_fields(F.col("doc")))


def track_documents(current: DataFrame) -> DataFrame:
    """One typed row per current track document; ``track_id`` is the document's own id."""
    docs = documents_of(current, "tracks")
    return docs.select("resource_id", *track_fields(F.col("doc")))


def json_documents(df: DataFrame, column: str = "body", schema: str | None = None,
                   alias: str = "doc") -> DataFrame:
    """Parse a JSON string column into nested rows.

    With ``schema`` (Spark DDL) the column is read with ``from_json``.
    Without it, one schema merged over all documents is worked out first (see
    :func:`cratedig.operators.structure.merged_schema`).  Unparsable text gives a NULL ``alias`` column.
    """
    text = F.col(column)
    if schema is not None:
        return df.withColumn(alias, F.from_json(text, schema))
    documents = df.select(F.monotonically_increasing_id().alias("resource_id"), text.alias("body"))
    return df.withColumn(alias, read_as(text, merged_schema(documents)))
