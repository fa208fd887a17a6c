"""Documents that share an id, or have none, are judged by their own text."""

import pytest
from texts import frame, prose

from cratedig.llm import decontamination, line_dedup, suffix_dedup

IDS = [50, 50, None, None, 7, 7, 8]


def with_ids(spark, texts):
    return spark.createDataFrame(list(zip(IDS, texts)), "doc_id bigint, text string")


def test_lines(spark):
    texts = ["a\ncommon\nb", "common\nkeep me\nlast", "common\nc", "d", "e\ncommon", "e\ncommon", "common"]
    rows = line_dedup.deduplicated(with_ids(spark, texts), min_documents=5).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == sorted(zip(map(str, IDS), ["a\nb", "keep me\nlast", "c", "d", "e", "e", ""]))
    # Rows equal in id and text are one document: the six copies of "common" are in five.
    assert all("common" in r.text for r in line_dedup.deduplicated(with_ids(spark, texts), min_documents=6).collect() if r.text != "d")


@pytest.mark.parametrize("crowd", [5000, 1])
def test_passages(spark, crowd):
    a, b = prose(1, 60), prose(2, 60)
    texts = [prose(3, 30), a + prose(4, 9), b[:200] + a[100:250], prose(5, 20) + b[50:170], b, b, a[:90]]
    plain = {r.doc_id: bytes(r.kept) for r in suffix_dedup.deduplicated(frame(spark, texts), window=60, seed=24, crowd=crowd).collect()}
    rows = suffix_dedup.deduplicated(with_ids(spark, texts), window=60, seed=24, crowd=crowd).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in rows) == sorted((str(i), plain[n + 1]) for n, i in enumerate(IDS))


def test_contaminated_documents(spark):
    item = prose(1, 20)
    texts = [item, prose(2, 30), item + " x", prose(3, 30), prose(4, 30), prose(4, 30), item]
    clean = decontamination.decontaminated(with_ids(spark, texts), spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert sorted((str(r.doc_id), r.text) for r in clean.collect()) == sorted((str(i), t) for i, t in zip(IDS, texts) if item not in t)
