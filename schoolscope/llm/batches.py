"""Per-document Python steps over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from schoolscope.session import ship_package

#: Bytes of text that a step handles at a time; a longer text is handled alone.
SLICE_BYTES = 2**22


def slices(batch: pa.RecordBatch, column: int = 0) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold at most ``SLICE_BYTES`` of text, so memory does not grow with its rows.

    The text (or its encoded form) is the column itself or the first field of a structure; batches
    without text stay whole.
    """
    texts = batch.column(column)
    if pa.types.is_struct(texts.type):
        texts = texts.field(0)
    if not any(test(texts.type) for test in (pa.types.is_string, pa.types.is_large_string, pa.types.is_binary,
                                             pa.types.is_large_binary)):
        yield batch
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first, done = 0, 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """One batch for each group of equal keys, from rows sorted by that key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            if waiting and waiting[0][key][0] != batch[key][first]:
                yield pa.concat_batches(waiting)
                waiting = []
            waiting.append(batch.slice(first, last - first))
    if waiting:
        yield pa.concat_batches(waiting)


def refuse_clash(columns: list[str], new: list[str]) -> None:
    """Stop before any work if a column already has the name of a new one."""
    if clash := sorted({c.lower() for c in columns} & {c.lower() for c in new}):
        raise ValueError(f"the documents already have these columns, rename them first: {', '.join(clash)}")


def append_columns(df: DataFrame, source: str, fields: T.StructType,
                   compute: Callable[[pa.Array], Iterable[pa.Array | list]],
                   keep: list[str] | None = None) -> DataFrame:
    """Append columns that ``compute`` derives from column ``source``, batch by batch.

    ``keep`` lists the input columns to pass on (default: all).  New columns
    must not carry the name of a kept one.
    """
    ship_package(df.sparkSession)
    keep = df.columns if keep is None else keep
    refuse_clash(keep, fields.fieldNames())
    narrow = df.select(*[df[c] for c in dict.fromkeys([*keep, source])])
    schema = T.StructType([*[narrow.schema[c] for c in keep], *fields.fields])
    kinds = [to_arrow_type(f.dataType) for f in fields.fields]
    names, narrow_names = schema.fieldNames(), narrow.columns

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = narrow_names.index(source)
        for batch in (part for whole in batches for part in slices(whole, place)):
            made = compute(batch.column(place))
            new = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                   for x, kind in zip(made, kinds, strict=True)]
            old = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*old, *new], names)

    return narrow.mapInArrow(step, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; NULL counts as empty."""
    binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [x or b"" for x in texts.cast(binary).to_pylist()]


def as_text(texts: pa.Array) -> list[str]:
    """Every text as a string; NULL counts as empty."""
    return [x or "" for x in texts.to_pylist()]
