import hashlib
import re
from collections import Counter

import pytest
from texts import ODD, frame, prose

from cratedig.llm import decontamination, line_dedup, suffix_dedup


def sha(data):
    return hashlib.sha256(data).hexdigest()


def expected_removal(texts, window):
    seen = Counter()
    data = [(t or "").encode() for t in texts]
    for d in data:
        seen.update(d[i:i + window] for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, sha(bytes(b for b, g in zip(d, gone) if not g))))
    return out


@pytest.mark.parametrize("crowd", [5000, 1])
def test_repeated_passages_match_brute_force(spark, crowd):
    a, b, c = (prose(s, 60) for s in (1, 2, 3))
    texts = [*ODD, a, a, b + a[:150] + c, c[50:200] + b[:120], a[100:260] + "Z" + a[261:], c + c, "ab" * 200, prose(9, 40), a[20:90]]
    texts += [prose(20 + i, 8) + b[30:180] + prose(50 + i, 8) for i in range(6)]
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, sha(bytes(r.kept))) for r in suffix_dedup.deduplicated(
        frame(spark, texts), window=60, seed=24, crowd=crowd).collect()}
    assert [got[i + 1] for i in range(len(texts))] == expected_removal(texts, 60)


def test_no_documents_no_passages(spark):
    assert suffix_dedup.deduplicated(frame(spark, [])).count() == 0
    assert line_dedup.deduplicated(frame(spark, [])).count() == 0


def test_frequent_lines_match_brute_force(spark):
    shared = ["  Home | About ", "home | about", "HOME | ABOUT\t", "Ünique"]
    texts = [*ODD, *[f"{shared[i % 3]}\n{prose(i, 5)}\n\n{shared[i % 3]}" for i in range(5)], "Ünique\nünique", "x\n" * 70 + "home | about",
             "\n".join(["home | about"] * 80 + ["last"])]
    docs = frame(spark, texts)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    rows = {r.doc_id: r for r in line_dedup.deduplicated(docs, min_documents=4).collect()}
    assert rows[1].asDict().keys() - {"line_facts"} == set(docs.columns)
    for i, text in enumerate(texts):
        kept = [x for x in (text or "").split("\n") if seen[key(x)] < 4]
        row = rows[i + 1]
        assert (row.text or "") == "\n".join(kept)
        assert (row.line_facts.n_lines, row.line_facts.n_dropped) == (
            (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept))
        assert (row.n_words, row.spans) == (i, "x")


def expected_hits(text, items, window):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    words, hit, found = cut(text), set(), set()
    for name, item in items:
        item = cut(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("slice_words", [decontamination.SLICE_WORDS, 5])
def test_benchmark_matches_match_brute_force(spark, monkeypatch, slice_words):
    monkeypatch.setattr(decontamination, "SLICE_WORDS", slice_words)
    item = prose(5, 30)
    items = [("10", item), ("9", item[:200]), ("2", "Oak 7"), ("3", None), ("4", "..."), ("5", "É"), ("6", prose(6, 13)), ("6b", "a")]
    texts = [*ODD, item, prose(1, 40) + " " + item[30:200].upper() + "! " + prose(2, 40), "oak-7 x oak 7", "é", prose(6, 12), prose(6, 13),
             prose(6, 13) + " " + prose(6, 13), prose(8, 300) + " a"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(frame(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        n_words, n_hit, found = expected_hits(text, items, 13)
        row = rows[i + 1]
        assert (row.n_words, row.n_hit, sorted(row["items"])) == (n_words, n_hit, found)
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    clean = decontamination.decontaminated(frame(spark, texts), benchmark)
    assert clean.columns == frame(spark, texts).columns
    assert {r.doc_id for r in clean.collect()} == {k for k, r in rows.items() if not r.contaminated}


def test_repeated_ids_give_the_same_matches_in_one_slice_and_in_many(spark, monkeypatch):
    items = spark.createDataFrame([("a", prose(1, 20)), ("a", prose(2, 20)), ("b", prose(3, 20))], "item_id string, text string")
    docs = spark.createDataFrame([(1, prose(1, 20) + " " + prose(2, 20)), (1, prose(9, 50)), (None, prose(3, 20)), (None, "x")],
                                 "doc_id bigint, text string")

    def found():
        return sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.contamination(docs, items).collect())

    whole = found()
    assert whole == [("1", 40, 40, ["a", "a"]), ("1", 50, 0, []), ("None", 1, 0, []), ("None", 20, 20, ["b"])]
    monkeypatch.setattr(decontamination, "SLICE_WORDS", 15)
    assert found() == whole


def test_empty_benchmark_leaves_documents_clean(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.decontaminated(frame(spark, ODD), none).count() == len(ODD)
