"""Helpers for running Python on size-bounded Arrow chunks and broadcasting read-only models."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raintide.llm.arrays import run_start_mask
from raintide.operators.joins import fits_broadcast

# Small enough for a chunk's working arrays to roughly fit in the CPU cache.
DEFAULT_CHUNK_SIZE = 2**20

# Added to each row's length so that empty rows also count towards the chunk size.
ROW_OVERHEAD = 64


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: int | str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``chunk_size`` bytes or elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_sizes = (
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
        )
        chunk_starts = np.flatnonzero(
            run_start_mask(np.cumsum(row_sizes) // chunk_size)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow's pool retains freed memory, and Python workers are reused across tasks.
            pa.default_memory_pool().release_unused()


def append_columns(
    df: DataFrame,
    input_ddl: str,
    compute: Callable[..., Sequence],
    output_ddl: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Append the columns derived by ``compute``, replacing existing columns with the same names.

    ``input_ddl`` and ``output_ddl`` are DDL schemas such as ``"text string"``. ``compute`` is
    called once per chunk with one Arrow array per input and returns one sequence per output.
    """
    input_schema = StructType.fromDDL(input_ddl)
    output_schema = StructType.fromDDL(output_ddl)
    df = df.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in input_schema})
    column_names = df.columns
    input_indices = [column_names.index(name) for name in input_schema.names]
    passthrough_indices = [
        i
        for i, name in enumerate(column_names)
        if name.lower() not in output_schema.names
    ]
    output_fields = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, input_indices[0], chunk_size):
            result = chunk.select(passthrough_indices)
            computed = compute(*chunk.select(input_indices).columns)
            for field, values in zip(output_fields, computed, strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    # Use positional names so that columns with duplicate or dotted names pass through safely.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(column_names))))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *output_schema]
    )
    return positional_df.mapInArrow(process_batches, schema).toDF(
        *(column_names[i] for i in passthrough_indices), *output_schema.names
    )


class _PickleByValue:
    """Pickles an object together with its class, which a plain broadcast would have to import."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object. Each Python worker deserialises it once for all tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough; otherwise the join shuffles it."""
    return F.broadcast(df) if fits_broadcast(df) else df
