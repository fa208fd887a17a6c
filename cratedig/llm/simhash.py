"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each position that is set in more than half of the
64-bit hashes of a document's word shingles.  Two texts are linked if their
fingerprints differ in at most ``distance`` bits; groups are the connected
components of these links.

To find the links, a fingerprint is embedded as the bit counts of its 32
two-bit segments.  The Manhattan distance of two such vectors never exceeds the
number of differing bits, so it is a lower bound.  The segments form eight
groups.  If two vectors are within distance four, at least four groups are equal,
so both fall in the same cell of the grid that these four groups span, and there
is one grid for each choice of four groups.  Fingerprints meet in their
cells only; there the bound and then the exact bit distance decide.

A cell returns a spanning forest of its links, not all pairs, so groups of
copies stay linear.  Cells with more than ``CELL`` fingerprints are compared
slice by slice in many tasks.

Defined results: a text of fewer words than a shingle is one shingle; NULL and
wordless texts have the fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.blocks import arrow_schema
from cratedig.operators.graph import connected_components, spread_join
from cratedig.sources import storage

GROUPS, CELL = 8, 20_000
#: Fingerprints whose cells one task lists; each falls in 70.
SHARE = 20_000
_LINKS = "src bigint, dst bigint"
_LOW, _ONE = np.uint64(0x5555555555555555), np.uint64(1)


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed) for i in range(max(1, len(words) - shingle + 1))),
        np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """Per document: doc_id and its fingerprint as a signed 64-bit integer."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    shape = arrow_schema(schema)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], schema=shape)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(measure, schema)


def _cells(distance: int) -> Column:
    """The keys of all grid cells of a fingerprint: the bit counts of the chosen groups, and the choice."""
    low, high = (f"({bits} & 6148914691236517205L)" for bits in ("fingerprint", "shiftrightunsigned(fingerprint, 1)"))
    # The sum of a segment's two bits, without arithmetic that could overflow.
    pair = F.expr(f"({low} ^ {high}) | shiftleft({low} & {high}, 1)")
    width = 64 // GROUPS
    keys = []
    for number, chosen in enumerate(combinations(range(GROUPS), GROUPS - distance)):
        mask = sum(((1 << width) - 1) << (width * g) for g in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(pair.bitwiseAND(F.lit(signed)), F.lit(number)))
    return F.array(*keys)


def _segment_counts(prints):
    return (prints & _LOW) + ((prints >> _ONE) & _LOW)


def _near(one: np.uint64, many: np.ndarray, distance: int) -> np.ndarray:
    """Which fingerprints are within ``distance`` bits: the segment bound first, then the exact count."""
    counts = _segment_counts(many) ^ _segment_counts(one)
    differ, high = (counts | (counts >> _ONE)) & _LOW, (counts >> _ONE) & ~counts & _LOW
    # Of the counts 0, 1 and 2, only 0 and 2 are two apart, and only they differ in just the high bit.
    may = np.flatnonzero(np.bitwise_count(differ) + np.bitwise_count(high) <= distance)
    return may[np.bitwise_count(many[may] ^ one) <= distance]


def forest(prints: np.ndarray, nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints joined by chains of near ones, one fewer than each chain's members."""
    links, rest = [], np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        root = nodes[queue[0]]
        while queue and len(rest):
            near = _near(prints[queue.pop()], prints[rest], distance)
            if len(near):
                queue.extend(rest[near])
                links.extend((int(root), int(n)) for n in nodes[rest[near]])
                rest = np.delete(rest, near)
    return links


def _link_cells(distance: int):
    """Links within the cells of rows sorted by cell; the last cell of a batch waits for the next one."""
    shape = arrow_schema(_LINKS)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in _ended(batches):
            if batch is not None:
                kept = [np.concatenate([a, b.to_numpy()]) for a, b in zip(kept, batch.columns)]
            cell, prints, nodes = kept[0], kept[1].view(np.uint64), kept[2]
            if not len(cell):
                continue
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            ends = np.append(starts[1:], len(cell))
            if batch is not None:
                kept = [x[starts[-1]:] for x in kept]
                starts, ends = starts[:-1], ends[:-1]
            links = []
            pairs = starts[ends - starts == 2]
            close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
            links.extend(zip(nodes[close].tolist(), nodes[close + 1].tolist()))
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                links.extend(forest(prints[s:e], nodes[s:e], distance))
            src, dst = zip(*set(links)) if links else ((), ())
            yield pa.RecordBatch.from_pydict({"src": list(src), "dst": list(dst)}, schema=shape)

    return link


def _ended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links between distinct fingerprints (``fingerprint``, ``node``): src, dst, enough to connect each group."""
    dealt = prints.repartition(prints.count() // SHARE + 1, "fingerprint")
    placed = dealt.select(F.explode(_cells(distance)).alias("cell"), "fingerprint", "node")
    # A crowded cell is cut into slices by fingerprint; every pair of slices meets in a cell of its own.
    crowded = (placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CELL)
               .select("cell", F.ceil(F.col("n") / CELL).alias("slices")))
    crowded = storage.materialized(prints.sparkSession, crowded)
    if not crowded.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
        meet = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1),
                           lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))
        placed = (spread_join(placed, crowded, "cell", "left")
                  .select(F.explode(F.when(F.col("slices").isNull(), F.array("cell")).otherwise(meet)).alias("cell"),
                          "fingerprint", "node"))
    return (placed.repartition("cell").sortWithinPartitions("cell", "node")
            .mapInArrow(_link_cells(distance), _LINKS).distinct())


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """Per document: doc_id, fingerprint and component_id, the smallest doc_id of its group."""
    if distance >= GROUPS:
        raise ValueError(f"distance must be below {GROUPS}")
    spark = docs.sparkSession
    each = storage.materialized(spark, fingerprints(docs, shingle, seed))
    distinct = storage.materialized(spark, each.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = connected_components(near_links(distinct, distance))
    labels = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return spread_join(each, labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest doc_id.

    Of rows that share it one stays; a row without a doc_id stays only if its group has no other.
    """
    # Written before the row numbers are used, so that they stay the same; this copy of all texts is packed tightly.
    rows = storage.materialized(docs.sparkSession, docs.withColumn("near_row", F.monotonically_increasing_id()), "zstd")
    groups = simhash_groups(rows.select(F.col("near_row").alias("doc_id"), "text"), shingle, distance)
    ids = rows.select("near_row", "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "near_row"))
    kept = (ids.join(groups.select(F.col("doc_id").alias("near_row"), "component_id"), "near_row")
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first.near_row").alias("near_row")))
    gone = storage.materialized(docs.sparkSession, ids.select("near_row").join(kept, "near_row", "left_anti"))
    return rows.join(gone, "near_row", "left_anti").select(*docs.columns)
