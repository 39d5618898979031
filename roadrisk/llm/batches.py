"""Column-appending Arrow passes over documents, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 4 << 20
ROW_SLICE_BYTES = 1 << 20  # where each row stands alone, so that larger slices save nothing


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of ``batch`` with about ``limit`` bytes in the text column (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def texts_of(column: pa.Array) -> list[str]:
    return ["" if t is None else t for t in column.to_pylist()]


def append_columns(
    df: DataFrame, text: str, added: str, make: Callable[[], Callable[[pa.Array], list]], keep: list[str] | None = None
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from the text column.

    ``make`` runs once in each task and returns the function that turns a text
    column (a slice of a batch) into one array for each added column.
    ``keep`` lists the input columns of the result (default: all); added
    columns replace input columns of the same name.
    """
    fields = _parse_datatype_string(added).fields
    names = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = df.select(*[df[c] for c in kept])
    schema = StructType([StructField(f.name, f.dataType, True) for f in source.schema.fields] + fields)
    at = kept.index(text) if text in kept and dict(df.dtypes)[text] == "string" else len(kept)
    if at == len(kept):
        source = df.select(*[df[c] for c in kept], df[text].cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, at, ROW_SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], *work(part.column(at))], names=[f.name for f in schema.fields]
                )

    return source.mapInArrow(run, schema)
