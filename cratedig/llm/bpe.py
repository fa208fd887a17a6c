"""Byte-level BPE encoding and decoding of whole documents.

The vocabulary is a rank file (base64 token, rank), applied to each match of
``PATTERN`` as the ``tiktoken`` library does.  Long documents are cut into
overlapping chunks that many tasks pre-tokenise at once.  Where the boundaries of
two neighbouring chunks agree inside their overlap, both agree from there on,
so the text can be cut there; the pieces are then encoded in parallel and
their ids joined.  A document with a joint where the boundaries never agree (a
run of one kind of character longer than the overlap) is encoded in one piece.

Ids are stored as binary, four little-endian bytes each.  Decoding joins the raw
bytes of the tokens.  NULL and empty texts have no ids.  Every row has a result of
its own, also where a doc_id is NULL or repeated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.blocks import arrow_schema, once, slices
from cratedig.sources import storage

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's content, sent to the tasks (a vocabulary does not grow with the data)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _with_ids(rows: DataFrame, ranks: Broadcast) -> DataFrame:
    """``text`` replaced by ``ids`` and ``raw``, the bytes decoded from them; both in one pass through Python."""
    @F.arrow_udf("struct<ids: binary, raw: binary>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value)
        for part in (part for column in texts for part in slices(column)):
            ids, raw = [], []
            for text in part:
                found = encoding.encode_ordinary(text.as_py() or "")
                ids.append(np.array(found, "<u4").tobytes())
                raw.append(encoding.decode_bytes(found))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(raw, pa.binary())], names=["ids", "raw"])

    return rows.withColumn("tokens", once(encode)("text")).select(*[c for c in rows.columns if c != "text"], "tokens.*")


# The library's pattern syntax and this module's differ in which controls count as white space, so it is spelled out.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", f"[^{_WHITE}").replace(r"\S", f"[^{_WHITE}]").replace(r"\s", f"[{_WHITE}]"))


def boundaries(text: str) -> list[int]:
    """Where the matches of the split pattern start."""
    return [m.start() for m in _SPLIT.finditer(text)]


def _joints(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Per row the positions where its text can be cut: row, cuts (empty if a joint has none)."""
    schema = "row bigint, joint bigint, side int, places array<bigint>"
    shape = arrow_schema(schema)
    chunks = long.select("row", F.explode(F.sequence(F.lit(0), ((F.char_length("text") - 1) / chunk).cast("int"))).alias("c"), "text")
    start = F.greatest(F.col("c") * chunk - overlap, F.lit(0))
    chunks = chunks.select("row", F.col("c").cast("bigint").alias("c"), start.cast("bigint").alias("start"),
                           F.substring("text", start + 1, (F.col("c") + 1) * chunk + overlap - start).alias("text"))

    def pretokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, c, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                places = [start + b for b in boundaries(text)]
                for side, joint in ((1, c), (0, c + 1)):
                    if joint:
                        middle = joint * chunk
                        # A match that begins where the chunk was cut open says nothing about the text.
                        out.append((row, joint, side, [p for p in places if middle - overlap < p < middle + overlap]))
            yield pa.RecordBatch.from_pydict(
                dict(zip(("row", "joint", "side", "places"), map(list, zip(*out)))) if out else
                {"row": [], "joint": [], "side": [], "places": []}, schema=shape)

    both = (chunks.mapInArrow(pretokenise, schema).groupBy("row", "joint")
            .agg(F.max(F.when(F.col("side") == 0, F.col("places"))).alias("before"),
                 F.max(F.when(F.col("side") == 1, F.col("places"))).alias("after"))
            .filter(F.col("after").isNotNull()))
    place = F.array_min(F.array_intersect("before", "after"))
    return both.groupBy("row").agg(
        F.when(F.count(place) == F.count(F.lit(1)), F.array_sort(F.collect_list(place)))
        .otherwise(F.array().cast("array<bigint>")).alias("cuts"))


def encoded(docs: DataFrame, ranks: Broadcast, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per document: doc_id, ids and ``raw``, the bytes that the ids decode to."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = _with_ids(rows.filter(F.char_length("text") <= chunk), ranks)
    # Written before the row numbers are used, so that they stay the same.
    long = storage.materialized(docs.sparkSession, rows.filter(F.char_length("text") > chunk)
                                .withColumn("row", F.monotonically_increasing_id()))
    cuts = storage.materialized(docs.sparkSession, _joints(long, chunk, overlap))
    if cuts.isEmpty():
        return short
    ends = F.concat("cuts", F.array(F.char_length("text").cast("bigint")))
    pieces = (long.join(cuts, "row").select(
                  "row", "doc_id", "text", F.posexplode(F.arrays_zip(
                      F.concat(F.array(F.lit(0).cast("bigint")), "cuts").alias("s"), ends.alias("e"))).alias("piece", "at"))
              .select("row", "doc_id", "piece", F.substring("text", (F.col("at.s") + 1).cast("int"),
                                                     (F.col("at.e") - F.col("at.s")).cast("int")).alias("text")))
    parts = F.array_sort(F.collect_list(F.struct("piece", "ids", "raw")))

    def whole_column(name: str) -> Column:
        return F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part[name])).alias(name)

    whole = (_with_ids(pieces.repartition("row", "piece"), ranks).groupBy("row", "doc_id")
             .agg(whole_column("ids"), whole_column("raw")).drop("row"))
    return short.unionByName(whole)


def decoded(ids: Column, ranks: Broadcast) -> Column:
    """The raw bytes of a column of ids."""
    @F.arrow_udf("binary")
    def decode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks.value)
        for part in column:
            yield pa.array([encoding.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in part], pa.binary())

    return decode(ids)
