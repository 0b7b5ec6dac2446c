"""Size checks for choosing between execution plans for small and large inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Compressed input size that justifies a task's startup overhead, for costly work (e.g. parsing) and cheap work.
_BYTES_PER_COSTLY_TASK = 128 << 10
_BYTES_PER_CHEAP_TASK = 512 << 10

# The broadcast threshold is meant for compressed files. Uncompressed rows may exceed it by this factor.
_DECOMPRESSION_FACTOR = 8
_BYTES_PER_FIELD = 8
_UNKNOWN_SIZE = (1 << 63) - 1


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of the input files. Unlike `estimated_bytes`, this is not inflated by joins."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def file_count(frame: DataFrame) -> int:
    """Return the number of input files without fetching their names."""
    return len(frame._jdf.inputFiles())


def _get_sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()


def get_broadcast_threshold(frame: DataFrame) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are switched off."""
    return _get_sql_conf(frame).autoBroadcastJoinThreshold()


def is_auto_broadcastable(frame: DataFrame) -> bool:
    """Return whether the optimiser would broadcast `frame`. Useful for planning, but does not bound memory use."""
    return estimated_bytes(frame) <= get_broadcast_threshold(frame)


def measure_size(frame: DataFrame) -> tuple[int, int]:
    """Return the row count and uncompressed size in bytes. Triggers a Spark job."""
    row_bytes = F.lit(_BYTES_PER_FIELD * (1 + len(frame.columns))).cast("bigint")
    for field in frame.schema:
        if isinstance(
            field.dataType, (ArrayType, BinaryType, MapType, StringType, StructType)
        ):
            row_bytes = row_bytes + F.coalesce(
                F.octet_length(frame[field.name].cast("string")), F.lit(0)
            )
    row_count, total_bytes = frame.agg(F.count("*"), F.sum(row_bytes)).collect()[0]
    return row_count, total_bytes or 0


def key_bytes(frame: DataFrame, key: str) -> Column:
    """Return the size in bytes that `measure_size` assigns to a row containing only a non-null key."""
    string_bytes = (
        F.octet_length(key) if frame.schema[key].dataType == StringType() else F.lit(0)
    )
    return 2 * _BYTES_PER_FIELD + string_bytes


def get_broadcast_memory_limit(frame: DataFrame) -> int:
    """Return the maximum uncompressed broadcast size in bytes; negative if broadcasting is disabled."""
    return _DECOMPRESSION_FACTOR * get_broadcast_threshold(frame)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether both the estimated and the measured size of `frame` allow a broadcast.

    The estimate alone is unsafe because repetitive data can expand a thousandfold when decompressed.
    """
    return is_auto_broadcastable(frame) and measure_size(frame)[
        1
    ] <= get_broadcast_memory_limit(frame)


def broadcast_if_safe(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if `frame` passes the size check; prevent a broadcast if only its estimate is small."""
    if not is_auto_broadcastable(frame):
        return frame
    return F.broadcast(frame) if fits_broadcast(frame) else frame.hint("merge")


def shuffle_slices(frame: DataFrame) -> int:
    """Return the number of equal-sized shuffle partitions needed to keep each within the target task size."""
    conf = _get_sql_conf(frame)
    return max(
        2 * conf.numShufflePartitions(),
        input_bytes(frame) // conf.filesMaxPartitionBytes(),
    )


def fits_one_task(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within Spark's maximum file split size."""
    return estimated_bytes(frame) <= _get_sql_conf(frame).filesMaxPartitionBytes()


def _get_default_parallelism(frame: DataFrame) -> int:
    return frame.sparkSession.sparkContext.defaultParallelism


def estimate_task_count(frame: DataFrame) -> int:
    """Estimate the task count for costly work on `frame`: one per core, unless the input is tiny or large."""
    size_bytes = estimated_bytes(frame)
    full_splits = size_bytes // _get_sql_conf(frame).filesMaxPartitionBytes()
    return max(
        1,
        full_splits,
        min(_get_default_parallelism(frame), size_bytes // _BYTES_PER_COSTLY_TASK),
    )


def ensure_min_parallelism(
    frame: DataFrame, *keys: str, files_split: bool = True
) -> DataFrame:
    """Repartition a small input that has too few file splits to use the cores. Larger inputs are not shuffled.

    Parsing and hashing cost far more than reading, and would otherwise run in one task for a small table.
    If `files_split` is false, each file counts as a single split.
    """
    if frame.isStreaming or not fits_one_task(frame):
        return frame
    num_tasks = estimate_task_count(frame)
    num_splits = max(1, file_count(frame))
    if files_split:
        num_splits += estimated_bytes(frame) // max(
            1, _get_sql_conf(frame).filesOpenCostInBytes()
        )
    return frame.repartition(num_tasks, *keys) if num_splits < num_tasks else frame


def coalesce_small_input(frame: DataFrame) -> DataFrame:
    """Coalesce a small input to avoid small output files and repeated task startup overhead."""
    num_tasks = 1 + estimated_bytes(frame) // _BYTES_PER_CHEAP_TASK
    return (
        frame.coalesce(num_tasks)
        if num_tasks < _get_default_parallelism(frame)
        else frame
    )
