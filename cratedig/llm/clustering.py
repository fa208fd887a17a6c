"""Centroid clustering of vectors by population counts over bit planes.

The components become integers in steps of 1/256.  Bit ``p`` of the 64 components of a
vector is packed into one unsigned 64-bit word, its plane ``p``; the highest plane carries the
sign, as in two's complement.  The dot product of two vectors is then the sum over
all pairs of planes of 2 to the power of both places, times the bits set in the AND of the two words, and
squared distances follow from it.  All sums are integers, so the result does not depend on
how rows are dealt to tasks.

Vectors that haven't exactly 64 finite components take no part.  The planes are written once; each round reads
them, assigns every vector, and sends only one sum per centroid and component to the driver.

Defined results: ties go to the smaller cluster number; fewer vectors than centroids give one
centroid each; repeated ids are vectors of their own; a component beyond ``LIMIT`` steps counts as ``LIMIT``,
as squared distances would not fit 64 bits otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.blocks import arrow_schema
from cratedig.sources import storage

DIMENSIONS = 64
STEPS = 256
LIMIT = 1 << 27
#: Vectors handled at a time; their words stay in the processor's cache.
BLOCK = 1024


def whole_steps(vector: Column) -> Column:
    """The components as integers, NULL for a vector that takes no part."""
    def step(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * STEPS), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")

    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) == DIMENSIONS) & ~odd, F.transform(vector, step))


def n_planes(values: np.ndarray) -> int:
    """Planes that hold all the values, the sign's included."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1).bit_length() + 1


def packed(values: np.ndarray, planes: int) -> np.ndarray:
    """The planes of each row of 64 integers, one word each."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def unpacked(words: np.ndarray) -> np.ndarray:
    """The rows of 64 integers that the planes stand for."""
    bits = np.unpackbits(np.ascontiguousarray(words)[:, :, None].view(np.uint8), axis=2)
    return np.einsum("npc,p->nc", bits, place_values(words.shape[1]))


def place_values(planes: int) -> np.ndarray:
    places = 1 << np.arange(planes, dtype=np.int64)
    places[-1] *= -1
    return places


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b``, both packed."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(place_values(a.shape[1])):
        partial = np.zeros((len(a), len(b)), np.int64)
        for j, y in enumerate(place_values(b.shape[1])):
            partial += y * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
        total += x * partial
    return total


class Centroids:
    """The centroids of one round, ready to be compared with packed vectors."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.words = packed(values, n_planes(values))
        self.squares = (values * values).sum(axis=1)

    def nearest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector its centroid and the part of the squared distance that depends on the centroid."""
        apart = self.squares[None, :] - 2 * dots(words, self.words)
        cluster = apart.argmin(axis=1)
        return cluster, apart[np.arange(len(words)), cluster]


def plane_words(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of the vectors of a column of packed words."""
    for start in range(0, len(column), BLOCK):
        part = column.slice(start, BLOCK)
        yield part.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(part), -1)


def bit_planes(vectors: DataFrame) -> DataFrame:
    """vec_id and ``planes``, an array with one word per plane, for every vector that takes part."""
    rows = vectors.select("vec_id", whole_steps(F.col("embedding")).alias("steps")).filter(F.col("steps").isNotNull())
    span = rows.select(F.array_min("steps").alias("low"), F.array_max("steps").alias("high")).agg(F.min("low"), F.max("high")).first()
    planes = n_planes(np.array([x or 0 for x in span], np.int64))
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, planes array<bigint>"
    shape = arrow_schema(schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            words = packed(values, planes).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * planes, pa.array(words.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists.cast(shape.field("planes").type)], schema=shape)

    return storage.materialized(vectors.sparkSession, rows.mapInArrow(pack, schema))


def _first_centroids(table: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in the order of their hashes."""
    key = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows = table.orderBy(key.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    return unpacked(np.array([r.planes for r in rows], np.int64).view(np.uint64)) if rows else np.zeros((0, DIMENSIONS), np.int64)


def _moved(table: DataFrame, centroids: Centroids) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids.values), DIMENSIONS), np.int64)
        counts = np.zeros(len(sums), np.int64)
        for batch in batches:
            for words in plane_words(batch.column(0)):
                member = centroids.nearest(words)[0] == np.arange(len(sums))[:, None]
                # Exact: a block's sums stay far below 2**53.
                sums += (member.astype(float) @ unpacked(words)).astype(np.int64)
                counts += member.sum(axis=1)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(len(sums)), DIMENSIONS), "component": np.tile(np.arange(DIMENSIONS), len(sums)),
            "total": sums.ravel(), "n": np.repeat(counts, DIMENSIONS)})

    values = centroids.values.copy()
    parts = table.select("planes").mapInArrow(add_up, "cluster bigint, component bigint, total bigint, n bigint")
    for cluster, component, total, n in parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            values[cluster, component] = total // n
    return values


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5) -> DataFrame:
    """Each vector's cluster: vec_id, cluster, distance (squared), centroid (its components)."""
    table = bit_planes(vectors)
    values = _first_centroids(table, clusters)
    for _ in range(rounds if len(values) else 0):
        values = _moved(table, Centroids(values))
    final = Centroids(values)
    schema = f"vec_id {table.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint"

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*final.nearest(words), (unpacked(words) ** 2).sum(axis=1)) for words in plane_words(batch.column(1))]
            if found:
                cluster, apart, square = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(apart + square)], names=["vec_id", "cluster", "distance"])

    centroids = table.sparkSession.createDataFrame(
        [(i, [int(x) for x in row]) for i, row in enumerate(values)], "cluster int, centroid array<bigint>")
    return table.mapInArrow(assign, schema).join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "centroid")
