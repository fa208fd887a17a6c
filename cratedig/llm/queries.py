"""Reports of the corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import (
    bpe, clustering, decontamination, html_text, licenses, line_dedup, quality, ranked_search, sharding, simhash,
    suffix_dedup, token_counts, toxicity)
from cratedig.sources import storage
from cratedig.sources.storage import VersionedTable

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document covered by a 400-byte passage that occurs elsewhere, and a digest of the rest."""
    docs = _table(spark, folder, "documents")
    return suffix_dedup.removal_digests(docs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    fact = F.col("quality_facts")
    return quality.judged(_table(spark, folder, "documents")).select(
        "doc_id", *[fact[name].alias(name) for name in quality.STATISTICS], "base_failed", "kept",
        F.exp(quality.mean_surprise(fact, "byte")).alias("byte_perplexity"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    pieces = token_counts.load_pieces(spark, _tokenizer("piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of BPE ids, a digest of them, and one of the text decoded from them."""
    ranks = bpe.load_ranks(docs.sparkSession, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    rows = bpe.encoded(docs, ranks)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("raw", 256).alias("decoded_sha256"))


def bpe_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(_table(spark, folder, "documents"))


def frequent_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many recur in ten documents or more, and a digest of the others."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.deduplicated(docs).select(
        "doc_id", "line_facts.n_lines", "line_facts.n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extracted(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of each document."""
    first = F.transform("base_places", lambda p: p["first"])
    return licenses.license_scan(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("base_places").cast("bigint").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whether it counts as contaminated."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; the shards have near-equal bytes."""
    slot_map = VersionedTable(spark, storage.job_folder(spark, "document_shards", folder))
    return sharding.sharded(_table(spark, folder, "documents"), SHARDS, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding vector, its squared distance from the centroid, and how tight the clusters are."""
    rows = storage.materialized(spark, clustering.clustered(_table(spark, folder, "embeddings")))
    each = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = each.select(F.sum("cluster_inertia").alias("inertia"))
    return rows.join(F.broadcast(each.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the labels of a fifth of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
