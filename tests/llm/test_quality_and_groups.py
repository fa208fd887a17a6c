import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from texts import ODD, frame, prose

from cratedig.llm import html_text, licenses, quality, queries, simhash


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(spark):
    texts = [*ODD, "a b c a b c", "x\nx\n\nx \ny|#é", prose(1, 200), prose(2, 30) + "\n" + prose(2, 30), "é é é é é"]
    rows = {r.doc_id: r for r in quality.judged(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        row = rows[i + 1]
        assert tuple(row.quality_facts[name] for name in quality.STATISTICS) == expected_statistics(text)
        n, repeated = row.quality_facts.n_words, row.quality_facts.n_repeat_words
        assert row.base_failed == (n < 50 or 2 * repeated > n)
        assert not (row.kept and row.base_failed)


def test_texts_without_words_have_no_perplexity(spark, scratch):
    frame(spark, [None, "", prose(1, 80)]).write.parquet(os.path.join(scratch, "documents.parquet"))
    rows = {r.doc_id: r for r in queries.quality_verdicts(spark, scratch).collect()}
    assert [rows[i].byte_perplexity is None for i in (1, 2, 3)] == [True, True, False]
    assert [rows[i].kept for i in (1, 2, 3)] == [False, False, True]


def test_probabilities_of_each_context_sum_to_one(spark):
    texts = [prose(i, 200) for i in range(20)]
    rows = quality.kneser_ney(quality.ngram_counts(frame(spark, texts))).toPandas()
    assert rows["n"].sum() == sum(map(len, texts))
    total = rows.groupby(rows["code"].to_numpy() >> quality.BITS)["p"].sum()
    assert (total <= 1 + 1e-9).all() and total.mean() > 0.5


def test_ngrams_outside_the_sent_table_are_looked_up(spark):
    docs = frame(spark, [*ODD, *[prose(i, 80) for i in range(30)], "a rare xylophone quintet " * 3])
    docs = docs.unionByName(docs.filter("doc_id > 30"))

    def surprises(table):
        rows = quality.judged(docs, table=table).select("doc_id", "quality_facts.surprise", "kept").collect()
        return sorted((r.doc_id, round(r.surprise, 6), r.kept) for r in rows)

    whole = surprises(quality.TABLE)
    assert len(whole) == docs.count()
    assert surprises(50) == whole and surprises(0) == whole


def test_perplexity_rejects_foreign_text_and_keeps_the_rest(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    rows = quality.judged(docs).filter("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) > 0.99 * len(good)
    assert sum(bad) < 0.35 * len(bad)


def test_copies_of_a_text_do_not_change_the_verdicts(spark):
    docs = frame(spark, [prose(i, 80 + i) for i in range(40)])
    copies = docs.filter("doc_id = 7").withColumn("doc_id", F.explode(F.sequence(F.lit(100).cast("bigint"), F.lit(299).cast("bigint"))))

    def verdicts(rows):
        return {r.doc_id: (round(r.surprise, 6), r.kept) for r in
                quality.judged(rows).select("doc_id", "quality_facts.surprise", "kept").collect()}

    alone, crowded = verdicts(docs), verdicts(docs.unionByName(copies))
    assert sum(kept for _, kept in alone.values()) > 30
    assert {i: crowded[i] for i in alone} == alone
    assert {crowded[i] for i in range(100, 300)} == {alone[7]}


def test_kept_documents_have_their_own_columns(spark):
    docs = frame(spark, [*ODD, *[prose(i, 80) for i in range(40)]])
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() > 30
    assert quality.kept_documents(frame(spark, [])).count() == 0


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def expected_groups(prints, distance):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if bin(prints[i] ^ prints[j]).count("1") <= distance:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in ids}


def test_simhash_groups_match_brute_force(spark):
    base = prose(1, 300).split()
    texts = [*ODD, "one two three", "One two THREE", *[" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 300, 12)],
             *[prose(i, 60) for i in range(40)]]
    rows = {r.doc_id: r for r in simhash.simhash_groups(frame(spark, texts)).collect()}
    prints = {i + 1: expected_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == expected_groups(prints, 4)
    kept = simhash.without_near_duplicates(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == set(expected_groups(prints, 4).values())


def test_one_row_of_each_group_stays_with_repeated_or_missing_ids(spark):
    one, two, three = (prose(i, 60) for i in (1, 2, 3))
    docs = spark.createDataFrame([(5, one), (5, one), (None, one), (None, two), (None, two), (7, three), (5, three)], "doc_id bigint, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("5", one), ("None", two), ("5", three)])


@pytest.mark.parametrize("cell", [simhash.CELL, 5])
def test_links_connect_chains_and_crowds(spark, monkeypatch, cell):
    monkeypatch.setattr(simhash, "CELL", cell)
    draw = random.Random(4)
    prints = set()
    for _ in range(30):
        at = draw.getrandbits(64)
        for _ in range(draw.choice((1, 2, 12))):
            prints.add(at)
            for bit in draw.sample(range(64), draw.choice((2, 4, 5))):
                at ^= 1 << bit
    nodes = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in nodes.items()], "fingerprint bigint, node bigint")
    links = [(r.src, r.dst) for r in simhash.near_links(rows).collect()]
    assert len(links) < 70 * len(nodes)
    found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(rows)).collect()}
    assert {i: found.get(i, i) for i in nodes} == expected_groups(nodes, 4)


def test_license_statements(spark):
    texts = [None, "", "x" * 5, "Released under the MIT License.", "Licensed under the Apache License, Version 2.0. Under the MIT license!",
             "This work is licensed under the GNU General Public License, version 3.", "CC BY-NC 4.0; cc_by_nc", "Licensed under CC BY-NC 4.0.",
             "SPDX-License-Identifier: BSD-3-Clause", "We admit the license was lost under the bridge", "see the ISC license", "under the mit licenses", "the Expat license"]
    rows = [r for r in licenses.license_scan(frame(spark, texts)).orderBy("doc_id").collect()]
    assert [(r.n_words, [tuple(p) for p in r.base_places], r.labels) for r in rows] == [
        (0, [], []), (0, [], []), (1, [], []), (5, [(1, "mit")], ["mit"]), (12, [(8, "mit"), (3, "apache-2")], ["apache-2", "mit"]),
        (12, [], ["gpl-3"]), (8, [(0, "cc-by-nc"), (5, "cc-by-nc")], ["cc-by-nc"]), (7, [(2, "cc-by-nc")], ["cc-by-nc"]),
        (6, [], ["bsd-3"]), (9, [], []), (4, [], ["isc"]), (4, [], []), (3, [], ["mit"])]
    assert all(0 <= r.score <= 1 for r in rows)


NAMES = {
    "mit": "Expat", "mit-0": "MIT-0", "x11": "X Consortium", "apache-1": "Apache 1.1", "apache-2": "Apache2", "bsd-0": "0BSD", "bsd-2": "FreeBSD",
    "bsd-3": "New BSD", "bsd-4": "original BSD", "gpl-1": "GPLv1", "gpl-2": "GNU General Public License v2", "gpl-3": "GPLv3", "gpl": "GNU GPL",
    "lgpl-2": "GNU Library General Public License 2.1", "lgpl-3": "LGPLv3", "lgpl": "LGPL", "agpl-3": "AGPLv3", "agpl": "Affero General Public License",
    "gfdl": "GNU Free Documentation License", "mpl-1": "MPL 1.1", "mpl-2": "Mozilla Public License 2.0", "epl-1": "EPL 1.0",
    "epl-2": "Eclipse Public License v 2.0", "eupl": "EUPL 1.2", "cddl": "Common Development and Distribution License", "cpl": "Common Public License",
    "artistic-1": "Artistic 1.0", "artistic-2": "Artistic License 2.0", "isc": "ISC", "zlib": "zlib/libpng", "libpng": "libpng", "unlicense": "Unlicense",
    "wtfpl": "WTFPL", "boost": "BSL 1.0", "python": "PSF License", "php": "PHP 3.01", "ruby": "Ruby", "openssl": "OpenSSL", "postgresql": "PostgreSQL",
    "ofl": "SIL Open Font License 1.1", "odbl": "Open Database License", "odc-by": "ODC-By 1.0", "pddl": "Public Domain Dedication and License",
    "cc0": "CC0 1.0 Universal", "cc-by": "Creative Commons Attribution 4.0", "cc-by-sa": "CC BY-SA 4.0", "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "Creative Commons Attribution-NoDerivs", "cc-by-nc-sa": "CC-BY-NC-SA", "cc-by-nc-nd": "CC BY-NC-ND 4.0"}


def test_each_licence_is_found_by_a_name_of_its_own(spark):
    assert set(NAMES) == {label for label, _, _ in licenses.FAMILIES}
    rows = licenses.license_scan(frame(spark, [f"It is licensed under the {name} terms" for name in NAMES.values()])).collect()
    assert {label: label in rows[i].labels for i, label in enumerate(NAMES)} == dict.fromkeys(NAMES, True)


def spellings(pattern):
    """Every text that a name pattern matches."""
    def of(parts):
        texts = [""]
        for kind, value in parts:
            kind = str(kind)
            if kind == "LITERAL":
                ways = [chr(value)]
            elif kind == "IN":
                ways = [chr(c) for k, v in value for c in ([v] if str(k) == "LITERAL" else range(v[0], v[1] + 1))]
            elif kind == "BRANCH":
                ways = [text for branch in value[1] for text in of(branch)]
            elif kind == "SUBPATTERN":
                ways = of(value[-1])
            else:
                assert kind == "MAX_REPEAT" and value[:2] == (0, 1)
                ways = ["", *of(value[2])]
            texts = [text + way for text in texts for way in ways]
        return texts

    return of(re._parser.parse(pattern))


def test_every_spelling_of_a_name_has_a_keyword():
    missed = {(label, text) for label, keywords, name in licenses.FAMILIES for text in spellings(name)
              if not any(keyword in f" {text} " for keyword in keywords.split("|"))}
    assert not missed


def test_attribution_licences_are_found_without_their_full_name(spark):
    row = licenses.license_scan(frame(spark, ["Licensed under CC Attribution-ShareAlike 4.0"])).first()
    assert (row.labels, row.score) == (["cc-by-sa"], 1.0)


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><a href="/">Home</a></header>
<div class="sidebar"><p>Side words here.</p></div><{tag}><h1>The &amp; title</h1><p>First   line <b>bold<p>Second &eacute; line.<br>More.
<div class="ad">Buy now</div><p>Third line of text.</{tag}><div class="comments"><p>I liked it very much.</p></div><footer>&copy; 2020</footer>"""


def test_pages_lose_all_but_the_article(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    made = [(1000, "u", PAGE.replace("{tag}", "article")), (1001, None, None), (1002, "v", ""), (1003, "w", "<p"), (1004, "x", "<!-- open")]
    every = pages.unionByName(spark.createDataFrame(made, pages.schema))
    got = {r.page_id: r.text for r in html_text.extracted(every).collect()}
    assert got[1000] == "The & title\nFirst line bold\nSecond é line. More.\nThird line of text."
    assert [got[i] for i in (1001, 1002, 1003, 1004)] == [""] * 4
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_held_out_layouts_are_labelled_right(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    model, draw = html_text.train(pages, 100), random.Random(99)
    right = total = 0
    for seed in range(150):
        blocks = html_text.laid_out([prose(seed, 6), *[prose(seed * 9 + i, 8 + 9 * i) + "." for i in range(5)]], draw)
        right += sum(a == b.main for a, b in zip(model.decode(blocks), blocks))
        total += len(blocks)
    assert right > 0.97 * total
