"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelindex
from reelindex.storage.folders import get_file_system
from reelindex.storage.scratch import new_scratch_path

Value = TypeVar("Value")
BatchColumns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays need tens of bytes per byte of text, so limit how much text a task processes at once.
SLICE_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors so they can import it even if it is not installed there."""
    package_dir = Path(reelindex.__file__).parent
    context = spark.sparkContext
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    fs, path = get_file_system(spark, f"{new_scratch_path(spark, 'library')}.zip")
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path)
    context.addPyFile(fs.makeQualified(path).toUri().toString())
    _shipped_contexts.add(context)


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a model of bounded size. Workers reuse it, including any state it caches, across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[BatchColumns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each containing about ``slice_bytes`` of ``text``."""
    return map_batches(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in slices(batch, slice_bytes)
        ),
        schema,
    )


def slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``slice_bytes`` of ``text``."""
    end_offsets = np.cumsum(
        pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_indices, len(batch)]):
        yield batch.slice(start, end - start)
