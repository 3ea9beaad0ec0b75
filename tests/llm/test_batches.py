import pyarrow as pa

from schoolscope.llm import batches


def test_slices_bound_the_text_and_keep_every_row(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", None, "", "é" * 30, "abc", "abcdefgh", "", "x"]
    plain = pa.RecordBatch.from_pydict({"n": list(range(8)), "text": texts})
    row = pa.StructArray.from_arrays([pa.array(texts), pa.array(range(8))], ["text", "k"])
    nested = pa.RecordBatch.from_arrays([pa.array(range(8)), row], ["n", "row"])
    for batch in (plain, nested):
        parts = list(batches.slices(batch, 1))
        assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
        assert [p.num_rows for p in parts] == [3, 1, 1, 3]


def test_batches_without_rows_or_text():
    empty = pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})
    assert list(batches.slices(empty)) == []
    numbers = pa.RecordBatch.from_pydict({"n": [1, 2]})
    assert list(batches.slices(numbers)) == [numbers]
