"""Helpers for running Python functions over Arrow batches on executors, in size-bounded chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.functions.text import exact_column
from tallyhouse.runtime.workers import distribute_package

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2_000_000
# The C allocator's parameters M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, in bytes.
_ALLOCATOR_SETTINGS = {-1: 64 << 20, -3: 32 << 20}


def text_or_empty(name: str) -> Column:
    """Cast the column ``name`` to string, replacing null with an empty string."""
    return F.coalesce(exact_column(name).cast("string"), F.lit(""))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` per partition. It must yield columns (arrays or lists) matching ``schema``."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _configure_memory_reuse()
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(
                    list(map(_to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return rows.mapInArrow(process_partition, schema)


def map_values(
    column: Column, func: Callable[[pa.Array], Sequence], result_type: str
) -> Column:
    """Apply ``func`` to a string or array ``column`` as an Arrow UDF, with one result per value."""
    distribute_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(values: pa.Array) -> pa.Array:
        _configure_memory_reuse()
        results = [
            _to_arrow_array(func(values[chunk]), arrow_type)
            for chunk in slice_by_size(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, result_type)(column)


def _configure_memory_reuse() -> None:
    """Release unused Arrow memory and tune the C allocator to reuse memory for temporary arrays.

    By default freed arrays are returned to the OS, and page faults take a third of the runtime.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        for parameter, value in _ALLOCATOR_SETTINGS.items():
            mallopt(parameter, value)


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def slice_by_size(values: pa.Array, target_size: int = _SLICE_BYTES) -> list[slice]:
    """Return slices of about ``target_size`` bytes or list elements, without splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return runs(
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        // target_size
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal ``keys``."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal ``keys``."""
    return [
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(keys).tolist(), len(keys)])
    ]


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group ``batches`` by the integer column ``key``. The input must be sorted by it."""
    chunks = (batch[run] for batch in batches for run in runs(batch[key].to_numpy()))
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    offsets[1:] = np.cumsum(lengths)
    return pa.ListArray.from_arrays(offsets, values)
