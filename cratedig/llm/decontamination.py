"""Benchmark decontamination: find verbatim benchmark passages in a corpus.

Every task turns its share of the documents into suffix arrays over words and
looks up every suffix of the benchmark items in them by binary search.  A
match is a window of ``window`` consecutive item words (the whole item if it is
shorter); overlapping matches merge into the longest verbatim runs, reported
with their word positions.  Only suffixes that begin with a word pair of the
benchmark enter an array: no other can match.

The benchmark is sent to the tasks in slices of about ``SLICE_WORDS`` words, one at a
time, with one pass over the documents for each slice.

Defined results: NULL and empty texts have no words; an item without words never
matches; repeated items each count; each row has a result of its own, also where a
doc_id is NULL or repeated; an empty benchmark leaves every document
clean.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.blocks import ALPHANUMERIC, LOWER, RangeHash, arrow_schema, blocks, joined, word_bounds
from cratedig.llm.keys import document_key
from cratedig.sources import storage

SLICE_WORDS = 2_000_000
_BITS = 22

_FOUND = "doc_id {id}, n_words bigint, runs array<struct<start: bigint, end: bigint>>, items array<string>"


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each lower-cased word, and the index of its text."""
    data, offsets = joined(texts)
    data = LOWER[data]
    start, end = word_bounds(data, ALPHANUMERIC)
    keys = RangeHash.of_bytes(data).ranges(start, end) | np.uint64(1)
    return keys, np.searchsorted(offsets, start, "right") - 1


def _suffixes(keys: np.ndarray, owner: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` word keys from each position on, as strings that compare word by word.

    Words beyond the end of the text count as zero, which no word key is.
    """
    columns = np.zeros((len(at), depth), ">u8")
    for d in range(depth):
        i = np.minimum(at + d, len(keys) - 1)
        columns[:, d] = np.where((at + d < len(keys)) & (owner[i] == owner[at]), keys[i], 0)
    return columns.view(f"S{8 * depth}").ravel()


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * np.uint64(3) + second


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _BITS)).astype(np.int64)


class TestSuffixes:
    """The windows of a slice of benchmark items, ready to be looked up."""

    __test__ = False

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.names = [name for name, _ in items]
        self.window = window
        keys, owner = _words([text for _, text in items])
        length = np.bincount(owner, minlength=len(items))
        first = np.concatenate([[0], np.cumsum(length)])[:-1]
        need = np.minimum(length, window)
        position = np.arange(len(keys)) - first[owner]
        at = np.flatnonzero(position + need[owner] <= length[owner])
        self.item = owner[at]
        self.need = need[self.item]
        # The least and the greatest string with the same first words bound the range of matches.
        low = np.frombuffer(_suffixes(keys, owner, at, window).tobytes(), ">u8").reshape(-1, window).copy()
        beyond = np.arange(window)[None, :] >= self.need[:, None]
        high = np.where(beyond, np.uint64(0xFFFFFFFFFFFFFFFF), low).astype(">u8")
        low[beyond] = 0
        self.high, self.low = (x.view(f"S{8 * window}").ravel() for x in (high, low))
        # Bit tables of the first word or word pair: a cheap superset of the positions worth sorting.
        self.single, self.paired = np.zeros(1 << _BITS, bool), np.zeros(1 << _BITS, bool)
        self.single[_slot(keys[at[self.need == 1]])] = True
        begin = at[self.need > 1]
        self.paired[_slot(_pair(keys[begin], keys[begin + 1]))] = True

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
        """Per text: its number of words, the matched word runs and the matched items."""
        keys, owner = _words(texts)
        counts = np.bincount(owner, minlength=len(texts))
        runs: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[list[str]] = [[] for _ in texts]
        if not len(keys) or not len(self.low):
            return counts, runs, items
        may = self.single[_slot(keys)]
        may[:-1] |= self.paired[_slot(_pair(keys[:-1], keys[1:]))]
        at = np.flatnonzero(may)
        if not len(at):
            return counts, runs, items
        suffixes = _suffixes(keys, owner, at, self.window)
        order = np.argsort(suffixes, kind="stable")
        array, at = suffixes[order], at[order]
        left, right = np.searchsorted(array, self.low, "left"), np.searchsorted(array, self.high, "right")
        hits = right - left
        test = np.repeat(np.arange(len(hits)), hits)
        where = at[left[test] + np.arange(len(test)) - np.repeat(np.cumsum(hits) - hits, hits)]
        if not len(where):
            return counts, runs, items
        cover = np.zeros(len(keys) + 1, np.int64)
        np.add.at(cover, where, 1)
        np.add.at(cover, where + self.need[test], -1)
        hit = np.cumsum(cover[:-1]) > 0
        new = hit & ~(np.concatenate([[False], hit[:-1]]) & (owner == np.concatenate([[-1], owner[:-1]])))
        last = hit & ~(np.concatenate([hit[1:], [False]]) & (owner == np.concatenate([owner[1:], [-1]])))
        first = np.concatenate([[0], np.cumsum(counts)])
        for s, e in zip(np.flatnonzero(new), np.flatnonzero(last)):
            runs[owner[s]].append((int(s - first[owner[s]]), int(e + 1 - first[owner[s]])))
        for pair in np.unique(owner[where].astype(np.int64) * len(self.names) + self.item[test]):
            items[pair // len(self.names)].append(self.names[pair % len(self.names)])
        return counts, runs, items


def _merged(runs: Column) -> Column:
    """Sorted runs with overlapping and touching ones joined."""
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= run["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))
                      ).otherwise(F.concat(done, F.array(run)))

    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return F.aggregate(F.array_sort(runs), empty, add)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, the matched word runs and the ids of the matched items."""
    spark = docs.sparkSession
    # Written before the row numbers are used, here and below, so that they stay the same.
    tests = storage.materialized(spark, benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.monotonically_increasing_id().alias("row")))
    slices = (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * SLICE_WORDS) + 1

    def matches(rows: DataFrame, number: int) -> tuple[DataFrame, Broadcast]:
        """What each of the rows (doc_id, text) has of one slice, and the slice as sent."""
        part = tests.filter(F.pmod(F.xxhash64("row"), F.lit(slices)) == number).select("name", "text").collect()
        sent = spark.sparkContext.broadcast([(name, bytes(text)) for name, text in part])
        schema = _FOUND.format(id=rows.schema["doc_id"].dataType.simpleString())
        shape = arrow_schema(schema)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            suffixes = TestSuffixes(sent.value, window)
            for ids, texts in blocks(batches):
                counts, runs, items = suffixes.find(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "n_words": counts.tolist(),
                    "runs": [[{"start": s, "end": e} for s, e in r] for r in runs], "items": items,
                }, schema=shape)

        return rows.mapInArrow(search, schema), sent

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    if slices == 1:
        return matches(rows, 0)[0]
    rows = storage.materialized(spark, rows.withColumn("row", F.monotonically_increasing_id()))
    every = None
    for number in range(slices):
        found, sent = matches(rows.select(F.col("row").alias("doc_id"), "text"), number)
        found = storage.materialized(spark, found)
        sent.destroy()
        every = found if every is None else every.unionByName(found)
    whole = every.withColumnRenamed("doc_id", "row").groupBy("row").agg(
        F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.flatten(F.collect_list("items")).alias("items"))
    return rows.select("row", "doc_id").join(whole, "row").drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Matches with the verdict: contaminated if at least ``percent`` of a document's words are matched."""
    hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return (benchmark_matches(docs, benchmark, window).withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = (contamination(docs.select(document_key().alias("doc_id"), "text"), benchmark, window, percent)
           .filter("contaminated").select(F.col("doc_id").alias("bad_key")).distinct())
    return docs.join(bad, document_key() == bad["bad_key"], "left_anti")
