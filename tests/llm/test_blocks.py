"""Blocks of documents cut from Arrow batches."""

import tracemalloc

import pyarrow as pa

from cratedig.llm.blocks import ROWS, blocks, slices


def test_a_large_batch_is_read_piece_by_piece():
    texts = [bytes([i % 256]) * 2_000 for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"id": range(10_000), "text": pa.array(texts, pa.binary())})
    found = []
    tracemalloc.start()
    for ids, part in blocks([batch]):
        assert part == texts[ids[0]:ids[-1] + 1]
        found += ids
        del part
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(10_000))
    assert peak < 5_000_000


def test_slices_cover_all_rows():
    for n in (0, 1, ROWS, ROWS + 1, 3 * ROWS - 1):
        column = pa.array(range(n), pa.int64())
        parts = [part.to_pylist() for part in slices(column)]
        assert sum(parts, []) == list(range(n)) and all(0 < len(part) <= ROWS for part in parts)
