"""Helpers for running this package's Arrow and NumPy code in Spark tasks on bounded-size slices."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import registry_lake
from registry_lake.llm.arrays import lengths_to_offsets, run_starts
from registry_lake.storage.files import Folder
from registry_lake.storage.scratch import Scratch

SLICE_SIZE = 1 << 20
# Added to each row's size to bound the number of rows per slice.
ROW_OVERHEAD = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=16)
def _prepare_executors(spark: SparkSession) -> None:
    """Ship the package source to the executors so it does not need to be installed on them.

    Also lower the Arrow batch size unless the session already sets one. Spark's default-size batches are held in
    several off-heap copies and offer no benefit to code that processes them in slices.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_SIZE)
    package_dir = Path(registry_lake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    staging_dir = Folder(spark, Scratch(spark).new_path())
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    staging_dir.write(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(staging_dir.child(archive_name))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return row slices of roughly ``slice_size`` bytes or list items. Structs are sized by their first field."""
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_func(values).fill_null(0).to_numpy() + ROW_OVERHEAD
    )
    boundaries = [*run_starts(offsets[:-1] // slice_size).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Batches, column: str, slice_size: int = SLICE_SIZE
) -> Batches:
    """Split batches so that each holds roughly ``slice_size`` bytes in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch[column], slice_size)
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of output rows."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one slice at a time, producing a column of ``return_type``."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in iter_slices(batch, slice_size)
            )

    _prepare_executors(spark)
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for filters.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def numbers(table: pa.Table | pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Return the given columns of an Arrow table or batch as NumPy arrays."""
    return [table[column].to_numpy(zero_copy_only=False) for column in columns]
