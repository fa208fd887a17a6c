"""The catalog dataflow, wired once over a table of labelled responses.

::

    responses -> outcomes -+-> dead letters, fetch summary
                           +-> current playlist pages -> checks -> entries -+-> artists
                           |                                                +-> metadata -> album ids -+
                           +-> current albums -> album tracks ------------------------------------------+-> playlist album tracks
                           +-> current tracks -> track documents -> lookup (keys from album tracks) ----+-> details -> features

Every attribute is a lazy DataFrame; nothing runs until an action.  With the
landed response table as input the whole flow is one JVM-only plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators import albums, documents, playlists, rankings, responses
from cratedig.sources import tables


class Catalog:
    """All derived catalog relations of one set of landed responses."""

    def __init__(self, labelled: DataFrame | None, rows: DataFrame | None = None,
                 requests: DataFrame | None = None):
        """``labelled``: one row per response_id with ``outcome``.

        ``rows``: the same records with ``outcome`` but possibly with
        redelivered copies; current documents are picked from it directly,
        which saves a shuffle of every body.  Defaults to ``labelled``.
        ``requests``: one row per response_id, without bodies and outcomes, for
        reports that need neither.  Defaults to ``labelled``.
        A catalog built from current documents alone has neither; only the
        relations derived from documents are available then.
        """
        self.labelled = labelled
        self.rows = labelled if rows is None else rows
        self.requests = labelled if requests is None else requests

    @classmethod
    def from_raw(cls, raw: DataFrame) -> "Catalog":
        """From raw landed records, which may contain redelivered copies."""
        return cls(responses.label(raw), responses.with_outcome(raw), responses.distinct_requests(raw))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls.from_raw(tables.responses(spark, folder))

    @classmethod
    def from_current(cls, current: DataFrame) -> "Catalog":
        """From a table of current documents alone (enough for the enrichment chain)."""
        cat = cls(None)
        cat.current = current
        cat.documents = current
        return cat

    @classmethod
    def from_landed(cls, landed: DataFrame) -> "Catalog":
        """From the landing table, already free of copies and labelled."""
        return cls(landed)

    @cached_property
    def outcomes(self) -> DataFrame:
        return responses.response_outcomes(self.labelled)

    @cached_property
    def current(self) -> DataFrame:
        """Current documents with their version counts."""
        return responses.current_documents(self.rows)

    @cached_property
    def documents(self) -> DataFrame:
        """Current documents without version counts: what the catalog chain reads."""
        return responses.current_documents(self.rows, with_versions=False)

    @cached_property
    def album_docs(self) -> DataFrame:
        return documents.album_documents(self.documents)

    @cached_property
    def track_docs(self) -> DataFrame:
        return documents.track_documents(self.documents)

    @cached_property
    def pages(self) -> DataFrame:
        return playlists.playlist_pages(self.documents)

    @cached_property
    def checks(self) -> DataFrame:
        return playlists.playlist_checks(self.labelled, self.pages)

    @cached_property
    def entries(self) -> DataFrame:
        return playlists.playlist_entries(self.pages)

    @cached_property
    def playlist_tracks(self) -> DataFrame:
        return playlists.playlist_tracks(self.entries)

    @cached_property
    def playlist_artists(self) -> DataFrame:
        return playlists.playlist_artists(self.entries)

    @cached_property
    def playlist_metadata(self) -> DataFrame:
        return playlists.playlist_metadata(self.entries)

    @cached_property
    def album_ids(self) -> DataFrame:
        return playlists.playlist_album_ids(self.playlist_metadata)

    @cached_property
    def album_tracks(self) -> DataFrame:
        return albums.album_tracks(self.documents)

    @cached_property
    def expanded(self) -> DataFrame:
        """Every track of every album each playlist touches."""
        return albums.playlist_album_tracks(self.album_ids, self.album_tracks)

    @cached_property
    def track_ids(self) -> DataFrame:
        return albums.track_ids(self.expanded)

    @cached_property
    def lookup(self) -> DataFrame:
        return albums.track_lookup(self.track_docs, self.track_ids)

    @cached_property
    def details(self) -> DataFrame:
        return albums.track_details(self.expanded, self.track_docs)

    @cached_property
    def features(self) -> DataFrame:
        return albums.track_features(self.details)

    @cached_property
    def global_album_tracks(self) -> DataFrame:
        return rankings.global_album_tracks(self.expanded)

    @cached_property
    def dead_letters(self) -> DataFrame:
        return responses.dead_letters(self.labelled, self.documents, self.rows)
