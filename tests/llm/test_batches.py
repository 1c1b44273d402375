"""Tests that ``map_texts`` passes whole texts in size-bounded slices and keeps results row-aligned."""

from playfactor.llm.batches import map_texts
from tests.helpers import collect_tuples


def test_results_align_with_input_rows_across_slices(documents):
    texts = [None, "", "é" * 500, *("x" * (n % 40) for n in range(300))]

    def measure_sizes(text_slice):
        sizes = [len(text) for text in text_slice.to_pylist()]
        return [(size, sum(sizes)) for size in sizes]

    sizes_col = map_texts(
        measure_sizes, "own int, of_slice int", slice_bytes=100
    ).alias("measured")
    rows = collect_tuples(
        documents(texts).select("doc_id", sizes_col).select("doc_id", "measured.*")
    )
    assert [text_size for _, text_size, _ in sorted(rows)] == [
        len((text or "").encode()) for text in texts
    ]
    assert all(slice_size <= max(100, text_size) for _, text_size, slice_size in rows)
