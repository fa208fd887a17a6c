"""Catalog reports over a folder of landing tables.

Each function takes a session and the folder holding the landing tables
(``catalog_responses.parquet`` and friends) and returns a lazy DataFrame with
the report's columns.  Redelivered copies are dropped and outcomes labelled on
the way in, exactly as the landing job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators import (
    albums, artists, history, listings, playlists, rankings, responses, similarity, sketches, structure,
)
from cratedig.plans import enrichment
from cratedig.plans.catalog import Catalog
from cratedig.sources import tables


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog.from_folder(spark, folder)


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).outcomes


def batch_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).current


def album_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).album_docs


def track_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).track_docs


def album_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).album_tracks


def playlist_checks(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).checks


def json_array_rows(spark: SparkSession, folder: str) -> DataFrame:
    return playlists.json_array_rows(_catalog(spark, folder).pages)


def playlist_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).playlist_tracks


def playlist_artists(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).playlist_artists


def playlist_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).playlist_metadata


def playlist_album_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).album_ids


def playlist_album_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).expanded


def track_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).track_ids


def track_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).lookup


def track_details(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).details


def track_features(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder).features


def album_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.album_track_counts(_catalog(spark, folder).global_album_tracks)


def album_avg_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.album_avg_popularity(_catalog(spark, folder).global_album_tracks)


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_albums(_catalog(spark, folder).global_album_tracks)


def top_albums_per_playlist(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_albums_per_playlist(_catalog(spark, folder).expanded)


def top_tracks_per_album(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_tracks_per_album(_catalog(spark, folder).track_docs)


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.duration_histogram(_catalog(spark, folder).track_docs)


def album_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return albums.album_completeness(_catalog(spark, folder).album_docs)


def relinked_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return albums.relinked_tracks(_catalog(spark, folder).track_docs)


def release_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    return albums.release_date_quality(_catalog(spark, folder).album_docs)


def orphan_album_refs(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return albums.orphan_album_refs(cat.track_docs, cat.album_docs)


def album_membership_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return albums.album_membership_conflicts(cat.album_tracks, cat.track_docs)


def album_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return albums.album_name_collisions(_catalog(spark, folder).album_docs)


def playlist_summary(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return playlists.playlist_summary(cat.pages, cat.playlist_tracks)


def track_playlist_reach(spark: SparkSession, folder: str) -> DataFrame:
    return playlists.track_playlist_reach(_catalog(spark, folder).playlist_tracks)


def main_artist_entries(spark: SparkSession, folder: str) -> DataFrame:
    return playlists.main_artist_entries(_catalog(spark, folder).playlist_metadata)


def playlist_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    snaps = playlists.snapshot_sets(_catalog(spark, folder).rows)
    return playlists.playlist_membership_changes(snaps)


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return responses.fetch_summary(_catalog(spark, folder).labelled)


def refetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    return responses.refetch_queue(_catalog(spark, folder).labelled)


def stale_documents(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return responses.stale_documents(cat.documents, cat.requests)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return responses.redelivered_records(tables.responses(spark, folder))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    return responses.late_landings(_catalog(spark, folder).requests)


def hourly_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    return responses.hourly_request_volume(_catalog(spark, folder).requests)


def landing_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return responses.landing_delay_quantiles(_catalog(spark, folder).requests)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.stage_counts(_catalog(spark, folder))



def artist_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return artists.artist_credit_counts(_catalog(spark, folder).documents)


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return artists.artist_name_variants(_catalog(spark, folder).documents)


def duplicate_track_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return artists.duplicate_track_candidates(_catalog(spark, folder).documents)


def artist_collaboration_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return artists.artist_collaboration_pairs(_catalog(spark, folder).documents)


def artist_components(spark: SparkSession, folder: str) -> DataFrame:
    return artists.artist_components(_catalog(spark, folder).documents)


def album_popularity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.album_popularity_changes(_catalog(spark, folder).rows)


def track_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return history.track_popularity_trend(_catalog(spark, folder).rows)


def playlist_jaccard_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.playlist_jaccard_pairs(_catalog(spark, folder).playlist_tracks)


def similar_playlists_approx(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_playlists_approx(_catalog(spark, folder).playlist_tracks)


def distinct_tracks_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_tracks_approx(tables.responses(spark, folder))


def heavy_hitter_albums(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_albums(_catalog(spark, folder).requests)


def popularity_quantiles_by_album_type(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.popularity_quantiles_by_album_type(_catalog(spark, folder).album_docs)


def playlist_album_coverage(spark: SparkSession, folder: str) -> DataFrame:
    cat = _catalog(spark, folder)
    return albums.playlist_album_coverage(cat.expanded, cat.playlist_tracks)


def document_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    return structure.document_schema_report(_catalog(spark, folder).rows)


def album_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    pages = responses.with_outcome(tables.listing_pages(spark, folder))
    return listings.album_listing_pages(_catalog(spark, folder).documents, pages)


def playlist_pages_merged(spark: SparkSession, folder: str) -> DataFrame:
    pages = responses.with_outcome(tables.listing_pages(spark, folder))
    return listings.playlist_pages_merged(_catalog(spark, folder).rows, pages)


def related_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.related_tracks(_catalog(spark, folder).playlist_tracks)


def artist_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return artists.artist_top_tracks(_catalog(spark, folder).documents)


def withdrawn_resources(spark: SparkSession, folder: str) -> DataFrame:
    return responses.withdrawn_resources(_catalog(spark, folder).rows)
