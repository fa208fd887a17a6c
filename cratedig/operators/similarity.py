"""Playlist similarity by Jaccard overlap of track sets.

Pairing playlists through shared tracks directly would emit every pair of
playlists holding the chart hit.  Instead:

* exact pairs use prefix filtering (Chaudhuri et al., ICDE 2006; Vernica et
  al., SIGMOD 2010): order each set's tracks from rarest to most common; two
  sets with Jaccard >= t must share a track among the first
  ``|T| - ceil(t |T|) + 1`` of each, so only those prefixes are joined, and
  common tracks (last in the order) stay out of all but the smallest sets;
* approximate pairs use MinHash with banding (Broder 1997; Indyk and Motwani
  1998): sets agreeing on all ``rows`` minhashes of a band become candidates.

Candidates are verified against the exact sets, which hold at most one page
of tracks each, so every reported value is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def track_sets(tracks: DataFrame) -> DataFrame:
    """(playlist_id, tracks): distinct non-NULL track ids of each playlist."""
    return (tracks.filter(F.col("track_id").isNotNull())
            .groupBy("playlist_id").agg(F.array_sort(F.collect_set("track_id")).alias("tracks")))


def _verify(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    a = sets.select(F.col("playlist_id").alias("playlist_a"), F.col("tracks").alias("ta"))
    b = sets.select(F.col("playlist_id").alias("playlist_b"), F.col("tracks").alias("tb"))
    shared = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    scored = (candidates.join(a, "playlist_a").join(b, "playlist_b")
              .select("playlist_a", "playlist_b", shared.cast("bigint").alias("shared"),
                      (shared / union).cast("double").alias("jaccard")))
    return scored.filter((F.col("shared") > 0) & (F.col("jaccard") >= threshold))


def playlist_jaccard_pairs(tracks: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All unordered playlist pairs with Jaccard similarity of at least ``threshold``."""
    members = (tracks.filter(F.col("track_id").isNotNull())
               .select("playlist_id", "track_id").distinct())
    freq = members.groupBy("track_id").agg(F.count(F.lit(1)).alias("df"))
    by_rarity = Window.partitionBy("playlist_id").orderBy("df", "track_id")
    size_w = Window.partitionBy("playlist_id")
    ranked = (members.join(freq, "track_id")
              .withColumn("rank", F.row_number().over(by_rarity))
              .withColumn("n", F.count(F.lit(1)).over(size_w)))
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    prefix = ranked.filter(F.col("rank") <= prefix_len).select("playlist_id", "track_id", "n")
    left = prefix.select(F.col("playlist_id").alias("playlist_a"), "track_id", F.col("n").alias("na"))
    right = prefix.select(F.col("playlist_id").alias("playlist_b"), "track_id", F.col("n").alias("nb"))
    candidates = (left.join(right, "track_id")
                  .filter((F.col("playlist_a") < F.col("playlist_b"))
                          & (F.col("nb") >= F.col("na") * threshold)
                          & (F.col("na") >= F.col("nb") * threshold))
                  .select("playlist_a", "playlist_b").distinct())
    return _verify(candidates, track_sets(tracks), threshold)


def minhash_signatures(sets: DataFrame, bands: int, rows: int, seed: int = 17) -> DataFrame:
    """(playlist_id, band, sig): one hashed band signature per playlist and band."""
    k = bands * rows
    mins = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_min(F.transform("tracks", lambda t: F.xxhash64(F.lit(seed), i, t))))
    signed = sets.filter(F.size("tracks") > 0).select("playlist_id", mins.alias("mh"))
    band_sigs = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(j.alias("band"), F.xxhash64(F.slice("mh", j * rows + 1, rows)).alias("sig")))
    return signed.select("playlist_id", F.inline(band_sigs))


def similar_playlists_approx(tracks: DataFrame, threshold: float = 0.5, bands: int = 60,
                             rows: int = 3) -> DataFrame:
    """Estimated similar playlist pairs via MinHash banding.

    With 60 bands of 3 rows a pair at Jaccard 0.6 becomes a candidate with
    probability 1 - (1 - 0.6^3)^60 > 0.99999; one at 0.2 only about a third of
    the time.  Candidates are scored exactly and kept at ``threshold`` or more.
    """
    sets = track_sets(tracks)
    sigs = minhash_signatures(sets, bands, rows)
    a = sigs.select(F.col("playlist_id").alias("playlist_a"), "band", "sig")
    b = sigs.select(F.col("playlist_id").alias("playlist_b"), "band", "sig")
    candidates = (a.join(b, ["band", "sig"])
                  .filter(F.col("playlist_a") < F.col("playlist_b"))
                  .select("playlist_a", "playlist_b").distinct())
    return _verify(candidates, sets, threshold).select("playlist_a", "playlist_b", "jaccard")


def related_tracks(tracks: DataFrame, count: int = 5) -> DataFrame:
    """For each track the ``count`` tracks whose sets of playlists overlap most with its own.

    Pairs are counted playlist by playlist.  A playlist holds one page of tracks at most, so
    the pairs grow with the number of playlists, however popular a track is.
    """
    members = tracks.filter(F.col("track_id").isNotNull()).select("playlist_id", "track_id").distinct()
    reach = members.groupBy("track_id").agg(F.count(F.lit(1)).alias("playlists"))
    on_list = members.groupBy("playlist_id").agg(F.collect_list("track_id").alias("tracks"))
    pairs = (on_list.select(F.explode("tracks").alias("track_id"), "tracks")
             .select("track_id", F.explode("tracks").alias("related_track_id"))
             .filter(F.col("track_id") != F.col("related_track_id"))
             .groupBy("track_id", "related_track_id").agg(F.count(F.lit(1)).alias("shared")))
    other = reach.select(F.col("track_id").alias("related_track_id"), F.col("playlists").alias("other_playlists"))
    scored = pairs.join(reach, "track_id").join(other, "related_track_id").withColumn(
        "jaccard", F.col("shared") / (F.col("playlists") + F.col("other_playlists") - F.col("shared")))
    best = Window.partitionBy("track_id").orderBy(F.desc("jaccard"), F.desc("shared"), "related_track_id")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("track_id", "rank", "related_track_id", "shared", "jaccard"))
