"""Arrow-batch plumbing shared by the text operators.

Texts reach Python as raw UTF-8 in Arrow batches. Batches are cut by bytes, so
that a run of very long documents never sits in memory at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % divisor


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes (or list elements) of ``column``, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        block = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(starts, starts[1:]):
            yield batch.slice(begin, end - begin)


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's values as bytes; NULL is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


class Remembered(dict):
    """What ``compute`` gives for each key asked for; emptied when it holds ``most`` keys."""

    def __init__(self, compute: Callable, most: int) -> None:
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def ragged(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list per entry of ``lengths``, cut from the flat ``values``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def add_columns(
    df: DataFrame,
    text: str,
    fields: list[StructField],
    compute: Callable[[list[bytes]], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from a slice of texts.

    ``keep`` names the columns to carry along (default: all). A column that has
    the name of a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = StructType([df.schema[c] for c in kept] + fields)
    source = df.select(*kept) if text in kept else df.select(*kept, text)
    names = kept + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts_of(part, text))]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=names)

    return source.mapInArrow(run, schema)
