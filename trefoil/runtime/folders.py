"""Directory utilities for any file system accessible to Spark.

This module only deletes directories allocated by `new_unique_dir` in the current process.
"""

import uuid
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_own_folders: set[str] = set()


def new_unique_dir(parent: str, label: str) -> str:
    """Return a unique directory path under `parent` and register it as owned by this process."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory, cleaned up when Spark exits."""
    return new_unique_dir(_get_scratch_root(spark, _get_checkpoint_dir(spark)), label)


def get_session_dir(spark: SparkSession, label: str, subject: str) -> str:
    """Like `new_scratch_dir`, but return a stable path per session, `label` and `subject`."""
    root = _get_scratch_root(spark, _get_checkpoint_dir(spark))
    return f"{root}/{label}-{uuid.uuid5(uuid.NAMESPACE_URL, subject).hex}"


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder` if this process owns it; otherwise do nothing."""
    if folder in _own_folders:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)
        _own_folders.discard(folder)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing regular file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def list_completed_dirs(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of subdirectories that match `prefix` and have a `_SUCCESS` marker."""
    fs, marker_glob = _get_fs_and_path(spark, f"{parent}/{prefix}*/_SUCCESS")
    markers = fs.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, or fall back to the warehouse if all executors can access it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING)
    fs, _ = _get_fs_and_path(spark, warehouse_dir)
    if fs.getScheme() == "file" and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return warehouse_dir


@cache
def _get_scratch_root(spark: SparkSession, area: str) -> str:
    root = new_unique_dir(area, "trefoil")
    fs, path = _get_fs_and_path(spark, root)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return root


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
