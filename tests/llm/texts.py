"""Small corpora for the operator tests; all texts are made up."""

import random

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash beech".split()


def prose(seed, n, words=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(50)) for _ in range(n))


def frame(spark, texts, start=1):
    """Documents with the given texts, and columns that operators use inside."""
    rows = [(start + i, t, "en" if i % 3 else None, f"s{i % 2}", 0 if t is None else len(t), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int, spans string")


ODD = [None, "", " ", "\n\n", "a", "é ☃ x\x1cy", "AAAA " * 300, "\t x \r\n\x0b"]
