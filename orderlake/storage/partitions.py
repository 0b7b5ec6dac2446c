"""Partition overwrites and time travel for partitioned Parquet tables.

A change writes its rows once, staging them in the table's `_changes` directory, which ordinary readers ignore.
When the write completes, the change is marked ready and published by renaming directories: the old partitions
move into the change, which retains them as history, and the new ones move into the table. An interrupted change
is ignored if it was not ready, and otherwise completed by the next writer. The initial load is version 0, and
each change increments the version. Only one writer at a time is supported.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.storage import files
from orderlake.storage.tables import write_table

log = logging.getLogger(__name__)

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_CHANGES_DIR = "_changes"
_LOAD_ID = "_load_id"


class _Change(NamedTuple):
    version: int
    path: str
    is_published: bool


def partition_path_column(columns: Sequence[str]) -> Column:
    """A row's folder, such as `order_year=2024/order_month=3`, for integer or date columns."""
    segments = [
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION_VALUE)),
        )
        for name in columns
    ]
    return F.concat_ws("/", *segments)


def format_partition_path(**values: int | None) -> str:
    """Format partition values as a path, matching `partition_path_column`."""
    return "/".join(
        f"{name}={NULL_PARTITION_VALUE if v is None else v}"
        for name, v in values.items()
    )


def collect_partition_paths(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Collect the distinct partition paths of `rows`."""
    return [
        format_partition_path(**row.asDict())
        for row in rows.select(*columns).distinct().collect()
    ]


def build_partition_filter(columns: Sequence[str], folders: Collection[str]) -> Column:
    """Build a predicate on partition columns only, so that Spark prunes partitions not in `folders`."""
    return partition_path_column(columns).isin(list(folders))


def _list_partitions(spark: SparkSession, root: str, depth: int) -> list[str]:
    names = [name for name in files.list_names(spark, root) if "=" in name]
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_partitions(spark, f"{root}/{name}", depth - 1)
    ]


def _validate_partition_layout(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> None:
    """Reject a table with a different partition layout, since its old rows would remain alongside the new ones."""
    unexpected = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("_", ".", f"{columns[0]}="))
    ]
    if unexpected:
        raise ValueError(
            f"{path} is not in folders by {columns[0]}: it holds {unexpected[0]}; load it anew first"
        )


def _iter_ready_changes(spark: SparkSession, path: str) -> Iterator[_Change]:
    """Yield the table's ready or published changes, latest first."""
    names = (
        files.list_names(spark, f"{path}/{_CHANGES_DIR}")
        if files.is_directory(spark, path)
        else []
    )
    for name in reversed(names):
        markers = files.filter_existing_names(
            spark, change := f"{path}/{_CHANGES_DIR}/{name}", ["ready", "published"]
        )
        if markers:
            yield _Change(int(name.partition("-")[0]), change, "published" in markers)


def get_current_version(spark: SparkSession, path: str) -> int:
    """Return the latest fully published version."""
    latest = next(_iter_ready_changes(spark, path), None)
    return latest.version - (not latest.is_published) if latest else 0


def get_generation_id(spark: SparkSession, path: str) -> str:
    """Return an ID that is stable across appends and changes when the table is merged or reloaded."""
    if not files.list_names(spark, f"{path}/{_LOAD_ID}"):
        files.mark(spark, f"{path}/{_LOAD_ID}/{uuid.uuid4().hex}")
    return f"{files.list_names(spark, f'{path}/{_LOAD_ID}')[0]}-{get_current_version(spark, path)}"


def resolve_version_paths(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    folders: Collection[str] | None = None,
) -> dict[str, list[str]]:
    """Return the data paths of a table version (the current one by default), grouped by root directory.

    If `folders` is given, no other partitions are listed or opened.
    """
    current_version = get_current_version(spark, path)
    version = current_version if version is None else version
    later_changes = list(
        takewhile(
            lambda change: change.version > version, _iter_ready_changes(spark, path)
        )
    )
    if not 0 <= current_version - version <= len(later_changes):
        raise ValueError(
            f"{path} has no version {version}; its current version is {current_version}"
        )
    if not later_changes and folders is None:
        return {path: [path]}

    roots = {}
    for change in later_changes:
        plan = files.read_json(spark, f"{change.path}/plan.json")
        history_dir = f"{change.path}/replaced"
        archived = (
            plan["replaced"]
            if change.is_published
            else files.filter_existing_names(spark, history_dir, plan["replaced"])
        )
        roots |= (
            dict.fromkeys(plan["written"])
            | dict.fromkeys(plan["replaced"], path)
            | dict.fromkeys(archived, history_dir)
        )
    existing = (
        _list_partitions(spark, path, plan["depth"])
        if folders is None
        else files.filter_existing_names(spark, path, folders)
    )

    paths_by_root = defaultdict(list)
    for partition, root in (dict.fromkeys(existing, path) | roots).items():
        if root and (folders is None or partition in folders):
            paths_by_root[root].append(f"{root}/{partition}")
    return paths_by_root


def get_partitions_changed_since(
    spark: SparkSession, path: str, version: int
) -> set[str]:
    """Return the partitions written or replaced after `version`."""
    later_changes = takewhile(
        lambda change: change.version > version, _iter_ready_changes(spark, path)
    )
    plans = [
        files.read_json(spark, f"{change.path}/plan.json") for change in later_changes
    ]
    return {
        partition
        for plan in plans
        for partition in (*plan["written"], *plan["replaced"])
    }


def list_other_partitions(
    spark: SparkSession, path: str, columns: Sequence[str], folders: Collection[str]
) -> set[str]:
    """Return the table's current partitions, excluding those in `folders`."""
    return set(_list_partitions(spark, path, len(columns))).difference(folders)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    folders: Collection[str],
    markers: Sequence[str] = (),
) -> None:
    """Overwrite the partitions in `folders` with `rows` as a new version, leaving other partitions untouched.

    `rows` may be derived from the table itself, provided it is read after `recover_pending_change`. The
    files in `markers` are created if and only if the change takes effect. If `folders` is empty, no new
    version is created.
    """
    spark = rows.sparkSession
    if not folders:
        for marker in markers:
            files.mark(spark, marker)
        return
    _validate_partition_layout(spark, path, columns)
    change = files.TempDirectory(
        spark,
        f"{path}/{_CHANGES_DIR}",
        prefix=f"{get_current_version(spark, path) + 1:010d}-",
    ).path
    write_table(rows, f"{change}/written", columns)
    written = _list_partitions(spark, f"{change}/written", len(columns))
    replaced = files.filter_existing_names(spark, path, sorted({*folders, *written}))
    plan = {
        "depth": len(columns),
        "written": written,
        "replaced": replaced,
        "markers": list(markers),
    }
    files.write_json(spark, f"{change}/plan.json", plan)
    files.mark(spark, f"{change}/ready")
    _publish(spark, change, path)


def recover_pending_change(spark: SparkSession, path: str) -> None:
    """Finish publishing the change that an interrupted run left in the ready state, if any."""
    latest = next(_iter_ready_changes(spark, path), None)
    if latest and not latest.is_published:
        log.warning("finishing the interrupted change %s", latest.path)
        _publish(spark, latest.path, path)


def _publish(spark: SparkSession, change: str, path: str) -> None:
    plan = files.read_json(spark, f"{change}/plan.json")
    archive_moves = [
        (f"{path}/{partition}", f"{change}/replaced/{partition}")
        for partition in plan["replaced"]
    ]
    publish_moves = [
        (f"{change}/written/{partition}", f"{path}/{partition}")
        for partition in plan["written"]
    ]
    files.move_each(spark, archive_moves + publish_moves)
    for marker in (*plan["markers"], f"{change}/published"):
        files.mark(spark, marker)
