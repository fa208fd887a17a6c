import base64
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from texts import ODD, frame, prose
from tokenizers import Tokenizer, models

from cratedig.llm import bpe, sharding, token_counts
from cratedig.sources.storage import VersionedTable

TEXTS = [*ODD, prose(1, 50), "It's  a\n\n test,\tisn't it? 123abc", "x" * 300, " " * 200 + "y", "日本語のテキスト " * 30, "don't " * 80, "<s> ▁a"]


@pytest.mark.parametrize("chunk, overlap", [(bpe.CHUNK, bpe.OVERLAP), (64, 16), (50, 5)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    loaded = bpe.load_ranks(spark, path)
    rows = bpe.encoded(frame(spark, TEXTS), loaded, chunk, overlap)
    again = {r.doc_id: bytes(r.again) for r in rows.select("doc_id", bpe.decoded(rows["ids"], loaded).alias("again")).collect()}
    rows = rows.collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id - 1] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.raw) == again[row.doc_id] == text.encode()


def test_long_rows_with_repeated_or_missing_ids_stay_apart(spark):
    loaded = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = {1: [prose(1, 50)] * 2, 2: [prose(2, 60), prose(3, 40)], None: [prose(4, 50), prose(5, 70)]}
    expected = [(i, text) for i, group in texts.items() for text in group]
    rows = bpe.encoded(spark.createDataFrame(expected, "doc_id bigint, text string"), loaded, 64, 16).collect()
    assert sorted((str(r.doc_id), bytes(r.raw).decode()) for r in rows) == sorted((str(i), text) for i, text in expected)


def test_unigram_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    library = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))], 0, True))
    docs = frame(spark, TEXTS)
    got = {r.doc_id: r.n for r in docs.select(
        "doc_id", token_counts.token_count(docs["text"], token_counts.load_pieces(spark, path)).alias("n")).collect()}
    for i, text in enumerate(TEXTS):
        marked = "▁" + text.replace(" ", "▁") if text else ""
        assert got[i + 1] == len(library.encode(marked).ids)


def test_ties_go_to_the_longest_last_piece():
    pieces = [("<unk>", -9.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("c", -1.0), ("bc", -2.0), ("abc", -3.0)]
    library = Tokenizer(models.Unigram(pieces, 0, False))
    counter = token_counts.Counter(pieces)
    for text in ("ab", "abc", "aabc", "abcabc", "cab"):
        assert counter.solve(text) == len(library.encode(text).ids)


def test_shards_are_even_and_places_gapless(spark, scratch):
    texts = [*ODD, *[prose(i, 5 + i % 40) for i in range(600)]]
    docs = frame(spark, texts)
    table = VersionedTable(spark, os.path.join(scratch, "map"))
    rows = sharding.sharded(docs.unionByName(docs.limit(3)), 6, table).collect()
    assert len(rows) == len(texts) + 3
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(loads) - min(loads) < 0.02 * max(loads)
    for shard in range(6):
        assert sorted(r.place for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        data = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert sharding.sharded(frame(spark, []), 6, VersionedTable(spark, os.path.join(scratch, "none"))).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    first = sharding.balanced_map(sizes, 10)
    grown = {slot: size + (5 if slot % 3 else 0) for slot, size in sizes.items()}
    second = sharding.balanced_map(grown, 10, first)
    assert sum(first[s] != second[s] for s in sizes) < 50
    third = sharding.balanced_map(sizes, 11, first)
    assert 80 < sum(first[s] != third[s] for s in sizes) < 130
