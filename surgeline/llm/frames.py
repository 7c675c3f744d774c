"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20, rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``limit`` bytes of text, or one longer row.

    Keeps a task's memory in proportion to one slice, however long the texts are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if i > start and (size + n > limit or i - start >= rows):
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(sizes):
            yield batch.slice(start)


def with_columns(df: DataFrame, **types: str) -> T.StructType:
    """Schema of ``df`` with the given columns at its end; equal names (in any case) are replaced."""
    names = {name.lower() for name in types}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    return T.StructType(kept + [T.StructField(k, T._parse_datatype_string(v)) for k, v in types.items()])


def extend(batch: pa.RecordBatch, **values) -> pa.RecordBatch:
    """An Arrow batch with columns added at its end; equal names (in any case) are replaced."""
    names = {name.lower() for name in values}
    kept = [n for n in batch.schema.names if n.lower() not in names]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [pa.array(v) if not isinstance(v, pa.Array) else v for v in values.values()],
                                      names=kept + list(values))


def whole_text(column: str = "text"):
    """The text of a row, an empty one where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
