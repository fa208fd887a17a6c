"""Repeated passages: every byte covered by a ``WINDOW``-byte string that starts elsewhere too.

A sparse suffix array stands for the corpus.  Of all suffixes it keeps those that
begin at an anchor: in every window-sized string the ``SEED``-byte string with the
least hash, so equal windows have their anchors at the same place.  The suffixes are
ordered by the hash of their first ``SEED`` bytes: long matches are neighbours, which is all that
finding them needs, and no text has to be compared or moved to sort them.

The arrays form a logarithmic index family.  A new batch gets an array of its own
and is merge-scanned against the existing levels for matches; two levels of the same size merge
into one of the next size, so each suffix is rewritten a logarithmic number of times.

Matches are then settled exactly.  An anchor serves a run of neighbouring windows.  If the bytes
that the run spans occur twice as a whole, all its windows repeat.  What remains are the edges of repeated
passages: their bytes are fetched, and each window is compared by its own fingerprint.

Fingerprints have 64 bits; an edge window must agree in two of them.  Defined
results: texts shorter than a window, NULL and empty ones keep all their bytes; equal
texts longer than a window lose everything, in each copy; documents with a repeated or NULL doc_id
are documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.blocks import RangeHash, arrow_schema, blocks, joined
from cratedig.llm.keys import document_key
from cratedig.operators.graph import spread_join
from cratedig.sources import storage

WINDOW, SEED = 400, 160
BATCHES = 4
#: Edges of one seed compared in one task; the windows of more are counted row by row.
CROWD = 5_000
_PLACE = np.uint64((1 << 30) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    short = -len(values) % width
    table = np.append(values, np.full(short, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchor_runs(texts: list[bytes], window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, number of windows, seed hash, hash of all bytes."""
    data, offsets = joined(texts)
    nothing = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    if len(data) < window:
        return nothing
    hashes = RangeHash.of_bytes(data)
    seeds = hashes.windows(seed)
    least = _least((seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64), window - seed + 1)
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) - 1 >= window)
    inside[offsets[long]] += 1
    inside[offsets[long + 1] - window] -= 1
    inside = np.cumsum(inside[:len(anchor)], dtype=np.int8) > 0
    edge = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(edge)
    size = np.diff(np.append(first, len(anchor)))
    first, size = first[inside[first]], size[inside[first]]
    owner = np.searchsorted(offsets, first, "right") - 1
    return (owner, first - offsets[owner], size, seeds[anchor[first]],
            hashes.ranges(first, first + size - 1 + window))


def suffixes(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """One row per anchor of each document: seed, whole, doc_id, first, size."""
    schema = f"seed bigint, whole bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, first int, size smallint"
    shape = arrow_schema(schema)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            owner, first, size, seeds, whole = anchor_runs(texts, window, seed)
            yield pa.RecordBatch.from_arrays([
                pa.array(seeds.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids).take(pa.array(owner)),
                pa.array(first.astype(np.int32)), pa.array(size.astype(np.int16))], schema=shape)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(find, schema)


class SuffixIndex:
    """Levels of sorted seed hashes; level n holds the suffixes of 2**n batches."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: dict[int, DataFrame] = {}

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch of suffixes; returns the seeds that now occur twice because of it."""
        counted = batch.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
        array = storage.materialized(self.spark, counted.sortWithinPartitions("seed"))
        matches = array.filter("n > 1").select("seed")
        for level in self.levels.values():
            matches = matches.unionByName(array.select("seed").join(level.select("seed"), "seed"))
        matches = storage.materialized(self.spark, matches.distinct())
        rank = 0
        while rank in self.levels:
            both = array.unionByName(self.levels.pop(rank)).groupBy("seed").agg(F.sum("n").alias("n"))
            array = storage.materialized(self.spark, both.sortWithinPartitions("seed"))
            rank += 1
        self.levels[rank] = array
        return matches


def _window_hashes(batch: dict[str, list], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window of each context: number of the context, place in it, fingerprint."""
    data, offsets = joined(batch["context"])
    size = np.diff(offsets) - window
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    start = offsets[owner] + place
    return owner, place, RangeHash.of_bytes(data).ranges(start, start + window)


def _runs(owner: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Sorted (owner, place) pairs as runs: owner, first place, last place."""
    if len(owner):
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)]))
        last = np.append(new[1:], len(owner)) - 1
        yield from zip(owner[new].tolist(), place[new].tolist(), place[last].tolist())


def _compare_edges(window: int, schema: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated windows among contexts sorted by seed; the last seed of a batch waits for the next one."""
    shape = arrow_schema(schema)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def settle(rows: pa.Table) -> pa.RecordBatch:
            batch = rows.to_pydict()
            owner, place, hashes = _window_hashes(batch, window)
            hashes = hashes ^ np.array(batch["seed"], np.int64).view(np.uint64)[owner]
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            twice = np.zeros(len(hashes), bool)
            twice[order[1:]] |= same
            twice[order[:-1]] |= same
            out = [(batch["doc_id"][o], batch["first"][o] + a, batch["first"][o] + b + window)
                   for o, a, b in _runs(owner[twice], place[twice]) if batch["alone"][o]]
            return pa.RecordBatch.from_pylist([dict(zip(("doc_id", "start", "end"), r)) for r in out], schema=shape)

        for batch in batches:
            for piece in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                last = piece.column("seed")[-1].as_py()
                seeds = piece.column("seed").to_numpy()
                cut = int(np.argmax(seeds == last))
                if cut or (waiting and waiting[-1].column("seed")[0].as_py() != last):
                    yield settle(pa.Table.from_batches([*waiting, piece.slice(0, cut)]))
                    waiting = []
                waiting.append(piece.slice(cut))
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return compare


def _edge_spans(docs: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """Spans of the repeated windows of ``edges``: doc_id, start, end."""
    key = docs.schema["doc_id"].dataType.simpleString()
    spans = f"doc_id {key}, start int, end int"
    contexts = f"seed bigint, crowded boolean, alone boolean, doc_id {key}, first int, context binary"
    context_shape = arrow_schema(contexts)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = batch.column("text")[i].as_py()
                rows = [{"seed": e["seed"], "crowded": e["crowded"], "alone": e["alone"], "doc_id": batch.column("doc_id")[i].as_py(),
                         "first": e["first"], "context": text[e["first"]:e["first"] + e["size"] - 1 + window]}
                        for e in batch.column("edges")[i].as_py()]
                yield pa.RecordBatch.from_pylist(rows, schema=context_shape)

    per_doc = edges.groupBy("doc_id").agg(
        F.collect_list(F.struct("seed", "crowded", "alone", "first", "size")).alias("edges"))
    found = storage.materialized(docs.sparkSession, (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(per_doc, "doc_id").mapInArrow(cut, contexts)))
    few = (found.filter("not crowded").repartition("seed").sortWithinPartitions("seed")
           .mapInArrow(_compare_edges(window, spans), spans))

    hashed = f"seed bigint, hash bigint, alone boolean, doc_id {key}, start int"
    hashed_shape = arrow_schema(hashed)

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                rows = piece.to_pydict()
                owner, place, hashes = _window_hashes(rows, window)
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays([
                    piece.column("seed").take(take), pa.array(hashes.view(np.int64)), piece.column("alone").take(take),
                    piece.column("doc_id").take(take), pa.array((np.array(rows["first"])[owner] + place).astype(np.int32))],
                    schema=hashed_shape)

    each = found.filter("crowded").mapInArrow(explode, hashed).withColumn("key", F.struct("seed", "hash")).drop("seed", "hash")
    twice = each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    many = spread_join(each.filter("alone"), twice, "key").select("doc_id", "start", (F.col("start") + window).alias("end"))
    return few.unionByName(many)


def repeated_spans(docs: DataFrame, window: int = WINDOW, seed: int = SEED, batches: int = BATCHES, crowd: int = CROWD) -> DataFrame:
    """Byte ranges of each document that a repeated window covers: doc_id, start, end; they may overlap.

    Rows may share a doc_id only if their texts are equal.
    """
    spark = docs.sparkSession
    rows = storage.materialized(spark, suffixes(docs, window, seed))
    index, matches = SuffixIndex(spark), None
    for number in range(batches):
        new = index.add(rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == number))
        matches = new if matches is None else matches.unionByName(new)
    hit = spread_join(rows, matches.distinct(), "seed")
    runs = storage.materialized(spark, hit.groupBy("seed", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "size")).alias("one")))
    seeds = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 and fewest = 1")
    edges = runs.join(seeds, "seed").select("seed", (F.col("kinds") > crowd).alias("crowded"), (F.col("copies") == 1).alias("alone"), "one.*")
    whole = (spread_join(rows.withColumn("key", F.struct("seed", "whole")),
                         runs.filter("copies > 1").select(F.struct("seed", "whole").alias("key")), "key")
             .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("size") - 1 + window).alias("end")))
    return whole.unionByName(_edge_spans(docs, edges, window))


def without_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of maximal removed runs."""
    kept, runs, at = [], 0, -1
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > at:
            kept.append(text[max(at, 0):span["start"]])
            runs += 1
        at = max(at, span["end"])
    return b"".join([*kept, text[max(at, 0):]]), runs


def deduplicated(docs: DataFrame, window: int = WINDOW, **options: int) -> DataFrame:
    """Per document: doc_id, n_bytes, n_spans and ``kept``, its remaining bytes."""
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_bytes bigint, n_spans bigint, kept binary"
    spans = (repeated_spans(docs.select(document_key().alias("doc_id"), "text"), window, **options)
             .groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    shape = arrow_schema(schema)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*(c for c in batch.columns)):
                text = text.as_py() or b""
                kept, runs = without_spans(text, found.as_py() or [])
                out.append((doc.as_py(), len(text), runs, kept))
            columns = list(zip(*out)) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, shape)], schema=shape)

    rows = docs.select(document_key().alias("key"), "doc_id", F.col("text").cast("binary").alias("text"))
    return rows.join(spans, "key", "left").drop("key").mapInArrow(cut, schema)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay."""
    return deduplicated(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
