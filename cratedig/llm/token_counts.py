"""Token counts of documents under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text; dynamic
programming over its positions carries the best score and the number of pieces that
reach it.  Ties go to the segmentation whose last piece starts first, as in the
``tokenizers`` library's unigram model.  A character that no piece covers costs
ten more than the worst piece and counts one token per byte.

Spaces become the mark U+2581, with one more in front of the text.  No piece continues past a
word's end, so each distinct word is solved once and remembered.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.blocks import once

MARK = "▁"
REMEMBERED = 1_000_000
_UNKNOWN_COST = 10.0
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def load_pieces(spark: SparkSession, path: str) -> Broadcast:
    """The pieces and scores of a sentencepiece model file, sent to the tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return spark.sparkContext.broadcast([(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))])


class Counter:
    """Counts the tokens of texts; keeps the answers for up to ``REMEMBERED`` words."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in reversed(pieces):
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - _UNKNOWN_COST
        self.known = {piece for piece, _ in pieces if len(piece) == 1}
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _ in pieces)
        self.answers: dict[str, int] = {}

    def solve(self, text: str) -> int:
        best = [0.0] + [None] * len(text)
        count = [0] * (len(text) + 1)
        done = 0

        def unknown_up_to(end: int, done: int) -> int:
            # The single unknown character is the last candidate for its end, so it only wins outright.
            while done < end:
                if text[done] not in self.known:
                    score = best[done] + self.unknown
                    if best[done + 1] is None or score > best[done + 1]:
                        best[done + 1], count[done + 1] = score, count[done] + len(text[done].encode())
                done += 1
            return done

        for last, (size, gain) in self.automaton.iter(text):
            done = unknown_up_to(last, done)
            score = best[last + 1 - size] + gain
            if best[last + 1] is None or score > best[last + 1]:
                best[last + 1], count[last + 1] = score, count[last + 1 - size] + 1
        unknown_up_to(len(text), done)
        return count[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        text = MARK + text.replace(" ", MARK)
        if not self.by_word:
            return self.solve(text)
        total, answers = 0, self.answers
        for word in _WORDS.findall(text):
            n = answers.get(word)
            if n is None:
                if len(answers) >= REMEMBERED:
                    answers.clear()
                n = self.solve(word)
                if len(word) < 64:
                    answers[word] = n
            total += n
        return total


_counters: dict[int, Counter] = {}


def token_count(text: Column, pieces: Broadcast) -> Column:
    """The number of tokens of a text column."""
    @F.arrow_udf("bigint")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(tuple(pieces.value))
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(pieces.value)
        counter = _counters[key]
        for column in texts:
            yield pa.array([counter(t.as_py() or "") for t in column], pa.int64())

    return once(count)(text)
