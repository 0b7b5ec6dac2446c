"""Helpers for listing directories, moving files and writing markers on any Hadoop file system."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def filter_existing_names(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the relative paths in `names` that exist under `folder`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [name for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def parent(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def get_checkpoint_root(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if unset. Spark requires it to be shared by all nodes."""
    return spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()


def _to_qualified_prefix(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return f"{fs.makeQualified(hadoop_path).toString().rstrip('/')}/"


def require_shared_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise ValueError if it implicitly resolves to node-local storage on a cluster.

    Paths under the checkpoint directory count as shared, with or without a scheme. Use an explicit
    `file:` scheme for any other mount that all nodes share.
    """
    if (root := get_checkpoint_root(spark)) and _to_qualified_prefix(
        spark, path
    ).startswith(_to_qualified_prefix(spark, root)):
        return path
    is_local = _get_filesystem_and_path(spark, path)[
        0
    ].getUri().getScheme() == "file" and not path.startswith("file:")
    if is_local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{path} is on a machine's own disk; name a folder that every executor can reach"
        )
    return path


def move_each(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Rename each source to its target, in order. Skip existing targets, assuming an earlier attempt moved them."""
    if not moves:
        return
    fs = _get_filesystem_and_path(spark, moves[0][0])[0]
    path_class = _get_hadoop_path_class(spark)
    for source, target in moves:
        if not fs.exists(target_path := path_class(target)):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(path_class(source), target_path):
                raise OSError(f"could not move {source} to {target}")


def mark(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class TempDirectory:
    """A uniquely named directory created on instantiation. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
