"""Helpers for running vectorized functions in Spark tasks on size-bounded Arrow batches."""

import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Intermediate arrays are about 10x the size of the input text and should fit in the CPU cache.
BATCH_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]

_shipped_to = weakref.WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship jobtide's modules to the executors once per application, so they don't need it installed."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            archive_path = Path(
                SparkFiles.getRootDirectory(), "outgoing", "jobtide-modules.zip"
            )
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive_path, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.write(module, module.relative_to(package_dir.parent))
            context.addPyFile(str(archive_path))
        _shipped_to.add(context)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    payload_col: str | None = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to each partition's batches and build a DataFrame from the columns it yields.

    Each batch has at least one row, plus at most ``batch_bytes`` of ``payload_col`` data beyond that row.
    """
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(_split_batches(batches, payload_col, batch_bytes)):
            if len(columns[0]):
                arrays = [
                    _to_arrow_array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str | None = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but call ``function`` once per batch."""
    return map_partitions(
        rows, lambda batches: map(function, batches), schema, payload_col, batch_bytes
    )


def map_groups(
    rows: DataFrame,
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str | None = "text",
    batch_bytes: int = BATCH_BYTES,
    numbered_groups: int | None = None,
) -> DataFrame:
    """Like ``map_batches``, but batches are sorted by ``order`` and never split a group.

    The first column of ``order`` is the integer group key. Callers must bound the group size.
    Small groups share a batch to avoid the overhead of one call per group. If ``numbered_groups``
    is set, keys from 0 up to that number are assigned to partitions round-robin, regardless of size.
    """
    key = order[0]
    if numbered_groups is None:
        partitioned = rows.repartition(key)
    else:
        num_partitions = min(
            numbered_groups,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned = rows.repartitionById(num_partitions, rows[key].cast("int"))
    grouped = partitioned.sortWithinPartitions(*order)
    return map_partitions(
        grouped,
        lambda batches: map(function, _align_batches_to_groups(batches, key)),
        schema,
        payload_col,
        batch_bytes,
    )


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], payload_col: str | None, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch[payload_col]).to_numpy()
            if payload_col
            else np.zeros(len(batch), int)
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_bytes, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered_key != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)
