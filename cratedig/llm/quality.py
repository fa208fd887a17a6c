"""Quality rules: document statistics and perplexity bands under an n-gram model of the corpus.

The language model is a modified Kneser-Ney model over 5-grams of 128 character
classes (ASCII as it is, other bytes in 32 classes).  Spark counts the n-grams of
all documents and turns the counts into probabilities, level by level; the table
grows with the corpus.  Its most frequent n-grams, at most ``TABLE`` of them, go to
the tasks as sorted arrays of codes and log-probabilities.  Documents list their
other n-grams, which are looked up by a join.

Copies of a text in one language count once, in the model and in the limits below, so
however many there are, they don't change how other documents are judged.

Two perplexities judge a document, per byte and per word.  Each language has its
own lower and upper limits: the median of its documents plus and minus ``width``
standard errors, which shrink with the document's length.  Symbols strung between
words, word lists and repetition leave the band on one side or the other.

Defined results: NULL and empty texts have no words and fail the base rules;
documents without a language share one band; a language whose documents all fail
the base rules has no band, and nothing of it is rejected by perplexity; equal rows
get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.llm.blocks import (
    NON_SPACE, RangeHash, arrow_schema, blocks, joined, mix, once, word_bounds)
from cratedig.sources import storage

ORDER, BITS = 5, 7
#: N-grams sent to every task, at 16 bytes each.
TABLE = 2_000_000
#: N-grams a counting task gathers before it adds up equal ones, and hands on the sums if half as many are left.
GATHERED = 1_000_000
#: Bytes of text handled at a time; each takes some 200 bytes of working memory.
BLOCK = 1 << 17
_SPACE = 32
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _classes() -> np.ndarray:
    table = np.arange(256, dtype=np.int64)
    table[0x80:] &= 31
    table[:32] = 31
    table[~NON_SPACE] = _SPACE
    return table


_CLASSES = _classes()


def _codes(data: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte; texts are ORDER - 1 line feeds apart, so none reaches into another."""
    symbols = _CLASSES[data]
    codes = symbols.copy()
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back] << (BITS * back)
        codes[:back] |= _SPACE << (BITS * back)
    return codes


def _inside(offsets: np.ndarray) -> np.ndarray:
    """Which bytes belong to a text, not to the gap behind it."""
    inside = np.ones(offsets[-1], bool)
    for back in range(1, ORDER):
        inside[offsets[1:] - back] = False
    return inside


def _mark() -> Column:
    """Tells rows apart by what their verdict depends on."""
    return F.xxhash64("lang", "text").alias("mark")


def ngram_counts(docs: DataFrame) -> DataFrame:
    """How often each n-gram of character classes occurs in the distinct texts of the corpus: code, n."""
    shape = arrow_schema("code bigint, n double")

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, places = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([n for _, n in parts]))
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], schema=shape)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for copies, texts in blocks(batches, BLOCK):
            for times in set(copies):
                data, offsets = joined([text for text, n in zip(texts, copies) if n == times], ORDER - 1)
                codes, counts = np.unique(_codes(data)[_inside(offsets)], return_counts=True)
                parts.append((codes, counts / times))
                size += len(codes)
            if size > GATHERED:
                total = summed(parts)
                parts, size = [(total.column(0).to_numpy(), total.column(1).to_numpy())], len(total)
                if size > GATHERED // 2:
                    yield total
                    parts, size = [], 0
        if parts:
            yield summed(parts)

    # Each of n copies adds an n-th of its counts, so that no text is moved to find the first of them.
    copied = storage.materialized(docs.sparkSession, docs.groupBy(_mark()).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    rows = (docs.select(_mark(), F.col("text").cast("binary")).join(copied, "mark", "left")
            .select(F.coalesce("copies", F.lit(1)).alias("copies"), "text"))
    return (rows.mapInArrow(count, "code bigint, n double").groupBy("code")
            .agg(F.round(F.sum("n")).cast("bigint").alias("n")))


def _suffix(length: int) -> Column:
    return F.col("code").bitwiseAND(F.lit((1 << (BITS * length)) - 1))


def _discount(grams: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off a count, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (max(n, 1) for n in grams.agg(*[F.count_if(F.col("n") == c) for c in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    # Counts of counts of small corpora can give discounts outside their range.
    one, two, more = (d if 0 < d < c else 0.5 for c, d in enumerate(found, 1))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The n-grams with their modified Kneser-Ney probabilities: code, n, p.

    A context has at most 128 successors, so no group of a window or join is large.
    """
    spark = counts.sparkSession
    levels = [storage.materialized(spark, counts)]
    for length in range(ORDER - 1, 0, -1):
        # Below the highest order an n-gram counts once for each symbol seen before it.
        levels.insert(0, storage.materialized(
            spark, levels[0].groupBy(_suffix(length).alias("code")).agg(F.count(F.lit(1)).alias("n"))))
    lower = None
    context = Window.partitionBy(F.shiftright("code", BITS))
    for length, grams in enumerate(levels, 1):
        discount = _discount(grams)
        total = F.sum("n").over(context)
        rows = grams.select("code", "n", ((F.col("n") - discount) / total).alias("own"),
                            (F.sum(discount).over(context) / total).alias("spare"), _suffix(length - 1).alias("suffix"))
        if lower is None:
            rows = rows.withColumn("shorter", F.lit(1 / (1 << BITS)))
        else:
            rows = rows.join(lower.select(F.col("code").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        lower = storage.materialized(spark, rows.select("code", "n", F.expr("own + spare * shorter").alias("p")))
    return lower


class Model(NamedTuple):
    """Log-probabilities: the frequent n-grams as sorted arrays in every task, the others as a table."""

    frequent: Broadcast
    others: DataFrame


def fit_model(docs: DataFrame, table: int = TABLE) -> Model:
    """The corpus model; at most ``table`` n-grams are sent to the tasks."""
    grams = kneser_ney(ngram_counts(docs)).select("code", "n", F.log("p").alias("log"))
    bits = F.length(F.bin("n"))
    room, least = table, 64
    for size, n in grams.groupBy(bits.alias("size")).count().orderBy(F.desc("size")).collect():
        room -= n
        if room < 0:
            break
        least = size
    rows = grams.filter(bits >= least).select("code", "log").toArrow()
    codes, logs = rows["code"].to_numpy(), rows["log"].to_numpy()
    order = np.argsort(codes)
    arrays = codes[order], logs[order]
    return Model(docs.sparkSession.sparkContext.broadcast(arrays), grams.filter(bits < least).select("code", "log"))


def _per_text(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(owner, weights, minlength=n).astype(np.int64)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def statistics(texts: list[bytes], known: np.ndarray, logs: np.ndarray) -> dict[str, np.ndarray]:
    """The base statistics of each text, its negative log-likelihood over the known n-grams, and its other n-grams.

    The others come as one array for all texts, ``others``, with the number of each text in ``n_others``.
    """
    n = len(texts)
    data, offsets = joined(texts, ORDER - 1)
    start, end = word_bounds(data, NON_SPACE)
    owner = np.searchsorted(offsets, start, "right") - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    hashes = RangeHash.of_bytes(data)
    out = {"n_words": _per_text(owner, n)}

    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    out["word_chars"] = _per_text(owner, n, lead[end] - lead[start])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    out["n_symbols"] = symbols[offsets[1:]] - symbols[offsets[:-1]]

    line_end = np.flatnonzero(data == 0x0A)
    line_start = np.concatenate([[0], line_end + 1])[:-1]
    full = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(offsets, line_start, "right") - 1
    _, later = _repeats(hashes.ranges(line_start, line_end) + salt[line_owner])
    out["n_dup_lines"] = _per_text(line_owner[later], n)

    windows = RangeHash(hashes.ranges(start, end)).windows(3)
    own = owner[: len(windows)]
    whole = own == owner[2:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    twice, _ = _repeats(windows[at] + salt[own[at]])
    again = np.zeros(len(start), bool)
    for step in range(3):
        again[at[twice] + step] = True
    out["n_repeat_words"] = _per_text(owner[again], n)

    at = np.flatnonzero(_inside(offsets))
    codes = _codes(data)[at]
    place = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
    found = known[place] == codes if len(known) else np.zeros(len(codes), bool)
    surprise = np.zeros(len(data) + 1)
    surprise[at[found] + 1] = -logs[place[found]]
    total = np.cumsum(surprise)
    out["n_bytes"] = np.diff(offsets) - (ORDER - 1)
    out["surprise"] = total[offsets[1:]] - total[offsets[:-1]]
    out["others"] = codes[~found]
    out["n_others"] = _per_text(np.searchsorted(offsets, at[~found], "right") - 1, n)
    return out


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, lang, mark and ``quality_facts``, the statistics and the negative log-likelihood."""
    counts = (*STATISTICS, "n_bytes")
    fields = ", ".join(f"{name}: bigint" for name in counts) + ", surprise: double, others: array<bigint>"
    kind = arrow_schema(f"f struct<{fields}>").field("f").type
    frequent = model.frequent

    @F.arrow_udf(f"struct<{fields}>")
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.RecordBatch.from_arrays([pa.nulls(len(column)), column], ["id", "text"]) for column in texts)
        for _, part in blocks(batches, BLOCK):
            found = statistics(part, *frequent.value)
            ends = np.concatenate([[0], np.cumsum(found["n_others"])]).astype(np.int32)
            arrays = [pa.array(found[name], kind.field(name).type) for name in (*counts, "surprise")]
            others = pa.ListArray.from_arrays(pa.array(ends), pa.array(found["others"], pa.int64()))
            yield pa.StructArray.from_arrays([*arrays, others.cast(kind.field("others").type)], fields=list(kind))

    facts = F.col("quality_facts")
    # Written before the row numbers are used, so that they stay the same.
    rows = storage.materialized(docs.sparkSession, docs.select(
        "doc_id", "lang", _mark(), once(measure)(F.col("text").cast("binary")).alias("quality_facts"),
        F.monotonically_increasing_id().alias("row")))
    others = (rows.select("row", F.explode(facts["others"]).alias("code")).join(model.others, "code")
              .groupBy("row").agg((-F.sum("log")).alias("more")))
    whole = F.struct(*[facts[name].alias(name) for name in counts],
                     (facts["surprise"] + F.coalesce("more", F.lit(0.0))).alias("surprise"))
    return rows.join(others, "row", "left").select("doc_id", "lang", "mark", whole.alias("quality_facts"))


def base_failed(fact: Column) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return (fact["n_words"] < 50) | (100 * fact["n_repeat_words"] > 50 * fact["n_words"])


def mean_surprise(fact: Column, unit: str) -> Column:
    """The negative log-likelihood per ``byte`` or ``word``; NULL for a text without any."""
    return fact["surprise"] / F.nullif(fact[f"n_{unit}s"], F.lit(0))


def _language() -> Column:
    return F.coalesce(F.col("lang"), F.lit("")).alias("band_lang")


def bands(rows: DataFrame) -> DataFrame:
    """Per language, the centre and the spread of both perplexities (as mean log-likelihoods) over its distinct texts."""
    fact = F.col("quality_facts")
    good = rows.filter(~base_failed(fact)).select(_language(), "mark", *[
        x.alias(name) for name, x in {
            "byte_nll": mean_surprise(fact, "byte"), "word_nll": mean_surprise(fact, "word"),
            "n_bytes": fact["n_bytes"], "n_words": fact["n_words"]}.items()]).dropDuplicates(["band_lang", "mark"])
    spark = rows.sparkSession
    good = storage.materialized(spark, good)
    centre = storage.materialized(spark, good.groupBy("band_lang").agg(
        F.percentile_approx("byte_nll", 0.5).alias("byte_mid"), F.percentile_approx("word_nll", 0.5).alias("word_mid")))
    away = good.join(centre, "band_lang")
    spread = away.groupBy("band_lang").agg(*[
        # 1.4826 makes the median deviation that of a normal distribution's standard deviation.
        (1.4826 * F.percentile_approx(F.abs(F.col(f"{unit}_nll") - F.col(f"{unit}_mid"))
                                      * F.sqrt(f"n_{unit}s"), 0.5)).alias(f"{unit}_spread")
        for unit in ("byte", "word")])
    return storage.materialized(spark, centre.join(spread, "band_lang"))


def judged(docs: DataFrame, width: float = 4.0, table: int = TABLE) -> DataFrame:
    """Per document: doc_id, lang, mark, ``quality_facts``, ``base_failed`` and ``kept``."""
    model = fit_model(docs, table)
    rows = storage.materialized(docs.sparkSession, scored(docs, model))
    model.frequent.destroy()
    fact = F.col("quality_facts")
    limits = bands(rows)

    def fits(unit: str) -> Column:
        n, middle = F.nullif(fact[f"n_{unit}s"], F.lit(0)), F.col(f"{unit}_mid")
        # Even long documents differ by their subject, so the band keeps a least width.
        error = F.sqrt(F.pow(f"{unit}_spread", F.lit(2)) / n + F.pow(0.004 * middle, F.lit(2)))
        return F.abs(mean_surprise(fact, unit) - middle) <= width * error

    inside = F.coalesce(fits("byte") & fits("word"), F.lit(True))
    return (rows.join(limits, _language() == F.col("band_lang"), "left")
            .withColumn("base_failed", base_failed(fact))
            .withColumn("kept", ~F.col("base_failed") & inside))


def kept_documents(docs: DataFrame, width: float = 4.0) -> DataFrame:
    """The documents that pass all rules, with their own columns only."""
    bad = judged(docs, width).filter("not kept").select(F.col("doc_id").alias("bad_id"), F.col("mark").alias("bad_mark"))
    bad = storage.materialized(docs.sparkSession, bad.distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (_mark() == bad["bad_mark"]), "left_anti")
