"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are alike as far as they share subsequences of three letters.  A subsequence
counts ``DECAY`` for every other letter inside it, so that an insult with inserted letters still
resembles the plain one.  Punctuation inside words is dropped and letters set
apart by single spaces are read as one word before.

The kernel is compared with a few landmark words only (Nyström's method): those that most set apart the
toxic texts of the training sample.  A text's value for a landmark is the kernel of the most similar of its
words; similarities below ``LEAST`` count as none, which spares most words the full comparison.
The landmark values, decorrelated by the kernel among the landmarks, go to a linear support
vector machine.

The model is fitted on at most ``SAMPLE`` labelled texts of each label, none longer than ``SAMPLE_CHARS``.
All texts are scored whole.

Defined results: NULL and empty texts get the score of a text without any alike word; ids with both labels teach
nothing; if a label has no text to learn from, every score is 0; each row is a text of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.blocks import blocks, once
from cratedig.sources import storage

SAMPLE = 2000
SAMPLE_CHARS = 20_000
LANDMARKS = 160
#: Landmarks are compared in groups of similar ones, so that most words need no comparison with most of them.
GROUP = 8
#: Letters that a subsequence may stretch over, and what each letter skipped within it multiplies its weight by.
SPAN = 6
DECAY = 0.5
LEAST = 0.55
POWER = 3
#: Longer words are compared in overlapping parts of this length.
WORD = 24
_CODES = 1 << 18
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_STEPS = [(a, b, DECAY ** (a - 2)) for a, b in combinations(range(SPAN - 1, 0, -1), 2)]


def _letter_classes() -> np.ndarray:
    """A class per code point: 0 white space, 255 dropped, 1 to 26 a-z, 27 digits, 28 to 63 all others."""
    points = np.arange(0x110000)
    classes = (28 + points % 36).astype(np.uint8)
    classes[:128] = 255
    classes[[0x20, *range(9, 14)]] = 0
    classes[0x30:0x3A] = 27
    classes[0x61:0x7B] = np.arange(1, 27)
    return classes


_CLASSES = _letter_classes()


def _norms() -> np.ndarray:
    """The kernel of a word with itself by its length, if no subsequence recurs in it."""
    length = np.arange(WORD + 1)
    return sum(weight ** 2 * np.maximum(length + 2 - a, 0) for a, _, weight in _STEPS)


_NORMS = np.maximum(_norms(), 1e-9)


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every word of three letters or more as a row of letter classes between zeros, and the index of its text."""
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    letters = _CLASSES[np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(letters != 255)
    letters = letters[at]
    edge = np.diff(np.concatenate([[0], (letters > 0).astype(np.int8), [0]]))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text = np.searchsorted(offsets, at[start], "right") - 1
    single = end - start == 1
    apart = np.ones(len(start), bool)
    apart[1:] = ~(single[1:] & single[:-1] & (text[1:] == text[:-1]))
    letters = letters[letters > 0]
    first = np.concatenate([[0], np.cumsum(end - start)])[:-1][apart]
    length = np.diff(np.append(first, len(letters)))
    text = text[apart]
    parts = np.maximum(-(-(length - WORD) // (WORD // 2)), 0) + 1
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + part * (WORD // 2)
    length = np.minimum(np.repeat(length, parts) - part * (WORD // 2), WORD)
    text = np.repeat(text, parts)
    long = length > 2
    first, length, text = first[long], length[long], text[long]
    rows = np.zeros((len(first), WORD + 2), np.uint8)
    inside = np.arange(WORD) < length[:, None]
    rows[:, 1:-1][inside] = letters[(first[:, None] + np.arange(WORD))[inside]]
    return rows, text


def _codes(rows: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """The weight and the numbers of the subsequences of every shape, one row per word."""
    wide = rows.astype(np.int32)
    width = rows.shape[1]
    for a, b, weight in _STEPS:
        if a < width:
            yield weight, wide[:, :width - a] << 12 | wide[:, a - b:width - b] << 6 | wide[:, a:]


def subsequences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, number and value of each subsequence of the words, scaled to a kernel of 1 with themselves."""
    length = (rows > 0).sum(axis=1)
    number, value = [], []
    for (a, _, _), (weight, codes) in zip(_STEPS, _codes(rows)):
        word, place = np.nonzero(np.arange(codes.shape[1]) + a <= length[:, None] + 1)
        number.append(word * _CODES + codes[word, place])
        value.append(np.full(len(word), weight))
    number, back = np.unique(np.concatenate(number), return_inverse=True)
    value = np.bincount(back, np.concatenate(value), len(number))
    word, number = np.divmod(number, _CODES)
    return word, number, value / np.sqrt(np.bincount(word, value ** 2, len(rows)))[word]


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _groups(kernel: np.ndarray) -> np.ndarray:
    """Landmark numbers, one row per group of ``GROUP`` similar ones; the last group repeats its own to fill up."""
    left, groups = np.arange(len(kernel)), []
    while len(left):
        order = left[np.argsort(-kernel[left[0], left], kind="stable")]
        groups.append(np.resize(order[:GROUP], GROUP))
        left = np.sort(order[GROUP:])
    return np.array(groups)


class Landmarks:
    """Landmark words, ready to be compared with the words of texts."""

    def __init__(self, rows: np.ndarray):
        word, number, value = subsequences(rows)
        used, place = np.unique(number, return_inverse=True)
        self.place = np.zeros(_CODES, np.int32)
        self.place[used] = np.arange(1, len(used) + 1)
        values = np.zeros((len(used) + 1, len(rows)), np.float32)
        values[place + 1, word] = value
        plain = values.T @ values
        self.kernel = plain.astype(float) ** POWER
        self.groups = _groups(plain)
        self.values = [np.ascontiguousarray(values[:, group]) for group in self.groups]
        #: The most that a subsequence can add to a word's kernel with any landmark of each group.
        self.most = np.stack([v.max(axis=1) for v in self.values], axis=1)

    def _may_match(self, rows: np.ndarray) -> np.ndarray:
        """Whether a word may resemble some landmark of a group, found without comparing it with each."""
        length = (rows > 0).sum(axis=1)
        bound = np.zeros((len(rows), len(self.groups)), np.float32)
        for low, high in ((0, 5), (5, 7), (7, 9), (9, 12), (12, WORD)):
            at = np.flatnonzero((length > low) & (length <= high))
            total = np.zeros((len(at), len(self.groups)), np.float32)
            for weight, codes in _codes(rows[at, :high + 2]):
                for column in self.place[codes.T]:
                    total += np.float32(weight) * self.most[column]
            bound[at] = total
        return bound >= LEAST * np.sqrt(_NORMS[length])[:, None]

    def similarities(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per group of landmarks: its number, the words that may resemble one, and their kernel with each."""
        may = self._may_match(rows)
        some = np.flatnonzero(may.any(axis=1))
        word, code, value = subsequences(rows[some])
        place = self.place[code]
        found = place > 0
        word, place, value = some[word[found]], place[found], value[found].astype(np.float32)
        for group, values in enumerate(self.values):
            at = np.flatnonzero(may[word, group])
            if len(at):
                start = _run_starts(word[at])
                alike = np.add.reduceat(values[place[at]] * value[at, None], start, axis=0)
                yield group, word[at[start]], np.where(alike >= LEAST, alike, 0) ** POWER

    def best(self, texts: list[str]) -> np.ndarray:
        """Per text the kernel of its most similar word with each landmark."""
        rows, text = words(texts)
        result = np.zeros((len(texts), len(self.kernel)), np.float32)
        distinct, back = np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_inverse=True)
        distinct = distinct.view(np.uint8).reshape(-1, rows.shape[1])
        for group, near, alike in self.similarities(distinct):
            row = np.full(len(distinct), -1)
            row[near] = np.arange(len(near))
            row = row[back]
            at = np.flatnonzero(row >= 0)
            first = _run_starts(text[at])
            place = text[at[first]][:, None], self.groups[group]
            result[place] = np.maximum(result[place], np.maximum.reduceat(alike[row[at]], first, axis=0))
        return result

    def of_text(self, texts: list[bytes]) -> np.ndarray:
        """As :meth:`best`, for texts of any length, which are read in pieces."""
        pieces, owner = [], []
        for i, text in enumerate(texts):
            at = 0
            while at < len(text) or at == 0:
                end = at + (1 << 19)
                if end < len(text):
                    end = max(text.rfind(b" ", at + 1, end), text.rfind(b"\n", at + 1, end)) if b" " in text[at + 1:end] else end
                pieces.append(text[at:end].decode("utf-8", "ignore").lower())
                owner.append(i)
                at = end
        result = np.zeros((len(texts), len(self.kernel)), np.float32)
        step = 1 if len(pieces) > len(texts) else len(pieces)
        for start in range(0, len(pieces), step):
            np.maximum.at(result, owner[start:start + step], self.best(pieces[start:start + step]))
        return result


def support_vectors(x: np.ndarray, toxic: np.ndarray, cost: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, both labels weighing the same; the last is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    weight = cost * len(x) / np.where(toxic, toxic.sum(), (~toxic).sum())
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        loss = np.maximum(1 - sign * (x @ w), 0)
        active = (x * (weight * (loss > 0))[:, None]).T
        change = np.linalg.solve(ridge + active @ x, ridge @ w - active @ (sign * loss))
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """The labelled texts to learn from: text, toxic."""
    each = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    each = each.filter((F.col("toxic") == F.col("most")) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = each.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").filter(F.char_length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")
    return storage.materialized(docs.sparkSession, rows.select("text", "toxic"))


def _telling_words(sample: DataFrame, count: int) -> list[str]:
    """The words that most set apart the toxic texts, by the texts that hold them."""
    each = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    held = each.filter(F.char_length("word").between(3, WORD)).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * sizes[0] / sizes[1]
    best = held.filter(F.col("toxic") > 1).orderBy(F.desc(F.col("toxic") * F.log(odds)), "word").limit(count)
    return [r.word for r in best.collect()]


class ToxicityModel:
    """Landmarks and the weights of their values."""

    def __init__(self, landmarks: Landmarks, weights: np.ndarray, offset: float):
        self.landmarks, self.weights, self.offset = landmarks, weights, offset

    def scores(self, texts: list[bytes]) -> np.ndarray:
        margin = self.landmarks.of_text(texts) @ self.weights + self.offset
        return 1 / (1 + np.exp(-4 * np.clip(margin, -100, 100)))


def fitted(landmarks: Landmarks, x: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """A model of the landmark values ``x``, decorrelated by the kernel among the landmarks."""
    spread, axes = np.linalg.eigh(landmarks.kernel)
    real = spread > 1e-6 * spread.max()
    apart = axes[:, real] / np.sqrt(spread[real])
    w = support_vectors(x @ apart, toxic)
    return ToxicityModel(landmarks, apart @ w[:-1], float(w[-1]))


def worst_sentences(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """The landmark values of each text's most toxic sentence."""
    found = []
    for text in texts:
        values = model.landmarks.best(_SENTENCE_END.split(text.decode("utf-8", "ignore").lower()))
        found.append(values[np.argmax(values @ model.weights)])
    return np.array(found)


def _evaluated(sample: DataFrame, function) -> tuple[np.ndarray, np.ndarray]:
    """The landmark values that ``function`` gives for the texts, and whether each is toxic."""
    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(function(texts).tolist(), pa.list_(pa.float32()))], names=["toxic", "x"])

    table = sample.select("toxic", F.col("text").cast("binary")).repartition(16).mapInArrow(values, "toxic int, x array<float>").toArrow()
    return table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(float), table["toxic"].to_numpy() == 1


def train(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, landmarks: int = LANDMARKS) -> ToxicityModel | None:
    """A model of ``labels`` (doc_id, toxic 0 or 1), or None if they don't hold both labels.

    A first model of the whole texts finds the most toxic sentence of each toxic one; the final
    model learns from these sentences too, so that one insult is enough.
    """
    sample = _sample(docs, labels, size)
    rows, _ = words(_telling_words(sample, landmarks))
    if not len(rows):
        return None
    marks = Landmarks(np.unique(rows, axis=0))
    x, toxic = _evaluated(sample, marks.of_text)
    first = fitted(marks, x, toxic)
    sentences, _ = _evaluated(sample.filter("toxic = 1"), lambda texts: worst_sentences(first, texts))
    return fitted(marks, np.concatenate([x, sentences]), np.concatenate([toxic, np.ones(len(sentences), bool)]))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The score of each text, from 0 to 1; 0.5 and more means toxic."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([pa.nulls(len(column)), column], names=["id", "text"])
            yield pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for _, part in blocks([batch]))]))

    return once(score)(text.cast("binary"))
