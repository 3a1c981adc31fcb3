"""Helpers for applying vectorized functions to a DataFrame in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.llm.arrays import slice_by_size, find_run_offsets, to_numpy
from airtally.llm.documents import temp_column_name
from airtally.session import apply_job_settings

# Vectorized code uses a few dozen bytes of memory per byte of text, so this keeps a Python worker near 200 MB.
BATCH_BYTES = 2 << 20

Columns = Mapping[str, Any]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch. It returns the output as arrays or lists keyed by column name."""
    arrow_schema = prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            to_batch(func(chunk), arrow_schema)
            for batch in batches
            for chunk in split_batch(batch)
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group rows by ``key`` and call ``func`` with each batch of complete groups and its group offsets.

    The key must be numeric and non-null. The caller must ensure that no group is large.
    """
    arrow_schema = prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            for columns in func(batch, find_run_offsets(to_numpy(batch[key]))):
                yield to_batch(columns, arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def with_batch_columns(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from batches of ``inputs``. It must return one row per input row."""
    arrow_schema = prepare_arrow_schema(docs, schema)
    temp_col = temp_column_name()

    @arrow_udf(schema)
    def compute_columns(rows: pa.Array) -> pa.Array:
        chunks = split_batch(pa.RecordBatch.from_struct_array(rows))
        return pa.concat_arrays(
            [to_batch(func(chunk), arrow_schema).to_struct_array() for chunk in chunks]
        )

    # Prevent a filter on a result column from being pushed down with a copy of the UDF, which would then run twice.
    nondeterministic_udf = compute_columns.asNondeterministic()
    with_struct = docs.withColumn(temp_col, nondeterministic_udf(struct(*inputs)))
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in arrow_schema.names}
    ).drop(temp_col)


def broadcast_with_code(spark: SparkSession, obj: Any) -> Broadcast:
    """Broadcast an object with its code via cloudpickle. Workers reuse it across tasks, so its caches persist."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    """Convert a DDL schema to Arrow. Also request batches of ``BATCH_BYTES`` from the session of ``df``."""
    apply_job_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, numpy arrays or lists."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by the size of its ``text`` column, in case the session is configured for larger batches."""
    sizes = (
        to_numpy(pc.binary_length(batch["text"]))
        if "text" in batch.schema.names
        else np.ones(len(batch), int)
    )
    return (batch[row_slice] for row_slice in slice_by_size(sizes, BATCH_BYTES))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(to_numpy(batch[key]))[-2]
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
