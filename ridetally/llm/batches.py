"""Helpers for running NumPy code over Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from ridetally.functions import ColumnOrName
from ridetally.llm.workers import task_scope
from ridetally.runtime import ship_package

# Process text in blocks of roughly this size to keep temporary arrays small.
BLOCK_BYTES = 1 << 20

_ONE_ROW_GROUP_BYTES = 128 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema` order."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        with task_scope():
            for columns in filter(len, func(batches)):
                arrays = starmap(
                    _to_arrow_array, zip(columns, arrow_schema.types, strict=True)
                )
                yield pa.RecordBatch.from_arrays(list(arrays), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], Sequence | np.ndarray | pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to blocks of texts as an Arrow UDF, treating nulls as empty strings."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_scope():
            for texts in batches:
                results = [
                    _to_arrow_array(func(block), arrow_type)
                    for _, block in iter_text_blocks(texts)
                ]
                yield pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for a filter on it.
    return arrow_udf(process_blocks, return_type).asNondeterministic()(text)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) blocks of roughly `block_bytes`, without splitting any text.

    Nulls are replaced with empty strings.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    for row_slice in find_key_runs(sizes_to_offsets(sizes)[:-1] // block_bytes):
        yield row_slice, texts[row_slice]


def find_key_runs(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal values in all `keys`."""
    change_points = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    boundaries = [0, *change_points.tolist(), len(keys[0])]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def iter_sorted_groups(batches: Batches, *key: str) -> Iterator[tuple[tuple, Batches]]:
    """Yield (key, batch iterator) for each group of a partition sorted by the `key` columns.

    The key columns must be non-null.
    """

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[name].to_numpy(zero_copy_only=False) for name in key]
            for row_slice in find_key_runs(*key_columns):
                yield tuple(column[row_slice.start] for column in key_columns), batch[
                    row_slice
                ]

    for key_value, group in groupby(split_by_key(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(size)` for each segment size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean `values` between each pair of consecutive offsets."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def spread(rows: DataFrame) -> DataFrame:
    """Repartition input from a single small file, which would otherwise run in one task."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > _ONE_ROW_GROUP_BYTES or len(rows.inputFiles()) != 1:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _to_arrow_array(
    values: Sequence | np.ndarray | pa.Array, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
