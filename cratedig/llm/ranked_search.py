"""Ranked lexical search of many queries at once, sharing the sums that queries have in common.

A document's score for a query is the sum of one impact per query term.  Queries
overlap in their terms, so the sets of terms that several of them hold are mined
first and become the nodes of a graph of sums.  For each block of documents every node
is worked out once, an accumulator with one value per document, and whatever queries
lie above it add it to their own.

The corpus is read once for each slice of queries: its documents shrink to the frequencies
of the slice's terms, a table that gives the document frequencies first and the scores then.  A slice
holds at most ``SLICE_QUERIES`` queries and about ``SLICE_BYTES`` of their text, which bounds what the tasks are sent.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased,
compared by a 64-bit fingerprint.

Defined results: NULL and empty texts have no terms, neither match nor count; each row is a
document or query of its own, also where ids are NULL or repeated; equal scores go by
ascending document id, NULL last; a query that matches nothing has no rows.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.llm.blocks import ALPHANUMERIC, LOWER, RangeHash, arrow_schema, blocks, joined, word_bounds
from cratedig.sources import storage

SLICE_QUERIES = 500
SLICE_BYTES = 1_000_000
#: Accumulator values held at a time.
CELLS = 1 << 21
#: Terms of one query that take part in the search for shared sets, the most widespread first. The others are only added up.
MINED_TERMS = 48
_BITS = 20

_FREQUENCIES = "doc_id {id}, n_terms bigint, terms array<int>, counts array<int>"


def term_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of each term, and the index of its text."""
    data, offsets = joined(texts)
    data = LOWER[data]
    start, end = word_bounds(data, ALPHANUMERIC)
    return RangeHash.of_bytes(data).ranges(start, end), np.searchsorted(offsets, start, "right") - 1


class Vocabulary:
    """Numbers for a set of terms."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.may = np.zeros(1 << _BITS, bool)
        self.may[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _BITS)).astype(np.int64)

    def frequencies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text its number of terms; and text, term number and frequency of each known term, by text."""
        keys, owner = term_keys(texts)
        lengths = np.bincount(owner, minlength=len(texts))
        at = np.flatnonzero(self.may[self._slot(keys)])
        number = np.minimum(np.searchsorted(self.keys, keys[at]), max(len(self.keys) - 1, 0))
        known = self.keys[number] == keys[at] if len(at) else np.zeros(0, bool)
        pairs, counts = np.unique(owner[at[known]] * len(self.keys) + number[known], return_counts=True)
        return lengths, *np.divmod(pairs, max(len(self.keys), 1)), counts


class SharedSums:
    """The graph of sums over the terms of a set of queries.

    Values 0 to ``n_terms`` - 1 are the terms'; each level of ``levels`` adds pairs of earlier values
    and appends the results; ``roots`` are the queries' totals.
    """

    def __init__(self, queries: list[list[int]], n_terms: int):
        self.n_terms = n_terms
        self.pairs: list[tuple[int, int]] = []
        self.depth: list[int] = []
        self.leaf = list(range(n_terms))
        # A term that a query repeats takes part once per repeat, each time as a node of its own with the term's value.
        copies: dict[tuple[int, int], int] = {}
        held: list[set[int]] = []
        for terms in queries:
            nodes = set()
            for term, count in Counter(terms).items():
                nodes.add(term)
                for copy in range(1, count):
                    if (term, copy) not in copies:
                        copies[term, copy] = len(self.leaf)
                        self.leaf.append(term)
                    nodes.add(copies[term, copy])
            held.append(nodes)
        self.n_leaves = len(self.leaf)
        self._share(held)
        self._close(held)

    def _add(self, a: int, b: int) -> int:
        self.pairs.append((a, b))
        self.depth.append(1 + max(self.depth[n - self.n_leaves] if n >= self.n_leaves else 0 for n in (a, b)))
        return self.n_leaves + len(self.pairs) - 1

    def _share(self, held: list[set[int]]) -> None:
        """Replace the pair of nodes that most queries hold by its sum, until no two queries share a pair."""
        spread = Counter(n for nodes in held for n in nodes)
        mined = [set(sorted((n for n in nodes if spread[n] > 1), key=lambda n: (-spread[n], n))[:MINED_TERMS]) for nodes in held]
        holders = defaultdict(set)
        for q, nodes in enumerate(mined):
            for n in nodes:
                holders[n].add(q)
        counts = Counter(pair for nodes in mined for pair in combinations(sorted(nodes), 2))
        heap = [(-count, *pair) for pair, count in counts.items() if count > 1]
        heapq.heapify(heap)
        while heap:
            count, a, b = heapq.heappop(heap)
            both = holders[a] & holders[b]
            if len(both) < 2:
                continue
            if len(both) < -count:
                heapq.heappush(heap, (-len(both), a, b))
                continue
            node = self._add(a, b)
            beside = Counter()
            for q in both:
                for nodes in (held[q], mined[q]):
                    nodes -= {a, b}
                beside.update(mined[q])
                held[q].add(node)
                mined[q].add(node)
            holders[a] -= both
            holders[b] -= both
            holders[node] = both
            for other, n in beside.items():
                if n > 1:
                    heapq.heappush(heap, (-n, other, node))

    def _close(self, held: list[set[int]]) -> None:
        """Add up what each query still holds, and bring the sums into levels."""
        roots = []
        for nodes in held:
            rest = sorted(nodes)
            while len(rest) > 1:
                odd = rest[len(rest) & ~1:]
                rest = [self._add(a, b) for a, b in zip(rest[::2], rest[1::2])] + odd
            roots.append(rest[0] if rest else -1)
        order = np.argsort(np.array(self.depth, np.int64), kind="stable")
        place = np.concatenate([np.array(self.leaf, np.int64), np.zeros(len(order), np.int64)])
        place[self.n_leaves + order] = self.n_terms + np.arange(len(order))
        pairs = place[np.array(self.pairs, np.int64).reshape(-1, 2)[order]]
        ends = np.cumsum(np.bincount(np.array(self.depth, np.int64))[1:]) if self.depth else []
        self.levels = np.split(pairs, ends[:-1]) if len(ends) else []
        self.roots = np.array([place[r] if r >= 0 else -1 for r in roots], np.int64)
        self.size = self.n_terms + len(pairs)

    def totals(self, impacts: np.ndarray) -> np.ndarray:
        """Each query's total per document, from the impacts (terms by documents)."""
        values = np.zeros((self.size + 1, impacts.shape[1]), np.int64)
        values[:self.n_terms] = impacts
        done = self.n_terms
        for level in self.levels:
            np.add(values[level[:, 0]], values[level[:, 1]], out=values[done:done + len(level)])
            done += len(level)
        return values[self.roots]


def term_weight(documents: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


class Ranking:
    """The best scores per query over blocks of documents."""

    def __init__(self, sums: SharedSums, weights: np.ndarray, documents: int, total_terms: int, top: int):
        self.sums, self.weights, self.top = sums, weights, top
        self.documents, self.total_terms = documents, total_terms
        self.best = np.zeros((len(sums.roots), top), np.int64)

    def add(self, n_terms: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query, document and score wherever a document may still be among the best.

        The documents come in the order in which equal scores rank.
        """
        norm = 75 + 25 * n_terms * self.documents // self.total_terms
        impacts = np.zeros((self.sums.n_terms, len(n_terms)), np.int64)
        impacts[term, doc] = self.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[doc]))
        scores = self.sums.totals(impacts)
        query, at = np.nonzero(scores >= np.maximum(self.best[:, :1], 1))
        score = scores[query, at]
        order = np.lexsort((at, -score, query))
        query, at, score = query[order], at[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, at, score, place = (x[place < self.top] for x in (query, at, score, place))
        new = np.zeros_like(self.best)
        new[query, place] = score
        self.best = np.sort(np.concatenate([self.best, new], axis=1), axis=1)[:, self.top:]
        return query, at, score


def _frequencies(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document its number of terms, and the frequencies of those in the vocabulary."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _FREQUENCIES.format(id=docs.schema["doc_id"].dataType.simpleString())
    shape = arrow_schema(schema)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            lengths, owner, term, n = sent.value.frequencies(texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))).cast(shape.field(c).type)
                     for c, x in (("terms", term), ("counts", n))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, shape.field("doc_id").type), pa.array(lengths.astype(np.int64)), *lists], schema=shape)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, schema)


def _slice_results(docs: DataFrame, queries: list[tuple[int, bytes]], top: int) -> DataFrame:
    """The candidates for each query of a slice: row (the query's), doc_id, score."""
    spark = docs.sparkSession
    keys, owner = term_keys([text for _, text in queries])
    vocabulary = Vocabulary(keys)
    number = np.searchsorted(vocabulary.keys, keys)
    table = storage.materialized(spark, _frequencies(docs, vocabulary))
    documents, total = table.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    held = np.zeros(len(vocabulary.keys), np.int64)
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([term_weight(documents, int(n)) for n in held], np.int64)
    sums = SharedSums([number[owner == q].tolist() for q in range(len(queries))], len(held))
    sent = spark.sparkContext.broadcast((sums, weights, np.array([row for row, _ in queries], np.int64)))
    schema = f"row bigint, doc_id {table.schema['doc_id'].dataType.simpleString()}, score bigint"
    shape = arrow_schema(schema)

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights, rows = sent.value
        ranking = Ranking(sums, weights, documents, total, top)
        step = max(CELLS // (sums.size + 1), 1)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                lengths = pc.list_value_length(part.column(2)).to_numpy(zero_copy_only=False)
                query, at, score = ranking.add(
                    part.column(1).to_numpy(zero_copy_only=False), np.repeat(np.arange(part.num_rows), lengths),
                    *(part.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3)))
                yield pa.RecordBatch.from_arrays([pa.array(rows[query]), part.column(0).take(pa.array(at)), pa.array(score)], schema=shape)

    return storage.materialized(spark, table.filter(F.size("terms") > 0).mapInArrow(rank, schema))


def ranked(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of each query: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text.
    """
    spark = docs.sparkSession
    # Written before the row numbers are used, so that they stay the same.
    queries = storage.materialized(spark, queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
                                   .withColumn("row", F.monotonically_increasing_id()))
    size, count = queries.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    slices = max((size or 0) // SLICE_BYTES, count // SLICE_QUERIES) + 1
    found = None
    for number in range(slices):
        part = queries.filter(F.pmod(F.xxhash64("row"), F.lit(slices)) == number).select("row", "text").orderBy("row").collect()
        results = _slice_results(docs, [(row, bytes(text)) for row, text in part], top)
        found = results if found is None else found.unionByName(results)
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranks = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranks.join(queries.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")
