"""Lines that recur across documents, dropped from all of them.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Their hashes are range-partitioned together with document and position, which
spreads a line that half of the corpus holds over many tasks and puts the copies
within one document side by side; only the first occurrence in each document counts.  The
result is one compressed bitmap per document, not text: for each 32 lines with a
dropped one, the number of the group and a word with a bit per dropped line.

Defined results: NULL and empty texts are one empty line, which always stays; a
document that loses all lines keeps an empty text; documents with a repeated or NULL doc_id
are documents of their own, but rows equal in doc_id and text count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.keys import document_key
from cratedig.operators.graph import spread_join
from cratedig.sources import storage

GROUP = 32
_WHITE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _LOWER)


def line_hashes(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row per line whose key has ``min_chars`` characters: doc_id, position and a 128-bit hash in two halves."""
    each = docs.select("doc_id", F.posexplode(lines(F.col("text"))).alias("position", "line"))
    return (each.select("doc_id", "position", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("hash"), F.xxhash64("key", F.lit(1)).alias("check"), "doc_id", "position"))


def drop_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Per document that loses lines: doc_id, n_dropped and ``dropped``, its bitmap. The ids have to be unique."""
    spark = docs.sparkSession
    key = F.struct("hash", "check").alias("key")
    rows = storage.materialized(spark, line_hashes(docs, min_chars)
                                .repartitionByRange("hash", "check", "doc_id", "position")
                                .sortWithinPartitions("hash", "check", "doc_id", "position"))
    # Copies within a document lie together, so the first step of each count folds them where they are.
    frequent = (rows.groupBy("hash", "check", "doc_id").agg(F.min("position").alias("first"))
                .groupBy(key).agg(F.count("first").alias("documents"))
                .filter(F.col("documents") >= min_documents).select("key"))
    frequent = storage.materialized(spark, frequent)
    hit = spread_join(rows.select(key, "doc_id", "position"), frequent, "key")
    words = hit.groupBy("doc_id", F.floor(F.col("position") / GROUP).cast("int").alias("group")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, position % {GROUP})")).alias("bits"))
    return words.groupBy("doc_id").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.array_sort(F.collect_list(F.struct("group", "bits"))).alias("dropped"))


def _drop_flags(bitmap: Column, n_lines: Column) -> Column:
    """The bitmap as one word per group of lines, the omitted groups filled in."""
    def padded(word: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(bitmap, i - 1)["group"]).otherwise(F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0).cast("bigint"), word["group"] - before - 1), F.array(word["bits"]))

    return F.flatten(F.transform(bitmap, padded))


def kept_text(text: Column, flags: Column) -> Column:
    """The text without the lines whose bit is set."""
    def stays(line: Column, i: Column) -> Column:
        word = F.coalesce(F.get(flags, F.floor(i / GROUP).cast("int")), F.lit(0).cast("bigint"))
        return F.call_function("shiftright", word, i % GROUP).bitwiseAND(F.lit(1)) == 0

    return F.array_join(F.filter(lines(text), stays), "\n")


def deduplicated(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """The documents without their frequent lines: their columns, with ``text`` cut, and ``line_facts``.

    ``line_facts`` holds n_lines (before) and n_dropped.
    """
    names = docs.columns
    maps = drop_bitmaps(docs.select(document_key().alias("doc_id"), "text"), min_documents, min_chars).select(
        F.col("doc_id").alias("map_key"), F.col("n_dropped").alias("map_n_dropped"),
        _drop_flags(F.col("dropped"), None).alias("map_flags"))
    joined = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), document_key().alias("row_key")).join(
        maps, F.col("row_key") == F.col("map_key"), "left")
    text = F.col("row.text")
    cut = F.when(F.col("map_flags").isNull(), text).otherwise(kept_text(text, F.col("map_flags")))
    facts = F.struct(F.size(lines(text)).cast("bigint").alias("n_lines"),
                     F.coalesce("map_n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
    return joined.select(*[(cut if c == "text" else F.col("row")[c]).alias(c) for c in names], facts.alias("line_facts"))
