"""Small-file I/O and directory listing on any Hadoop file system available to the Spark session."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from areashift.errors import CheckFailed, InputError

_TEMP_PATH_PATTERN = re.compile(r"\..+\.[0-9a-f]{32}\.(unfinished|replaced)")


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a path below its file system root."""
    return _resolve_path(spark, path)[1].depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def address(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def find_folders(spark: SparkSession, root: str, pattern: str) -> Iterator[str]:
    """Recursively yield relative paths of directories matching ``pattern``. Only matches are fetched from the JVM."""
    fs = _resolve_path(spark, root)[0]
    level_glob = escape_glob(root)
    root_depth = depth(spark, root)
    while len(fs.globStatus(_resolve_path(spark, f"{level_glob}/*")[1]) or ()):
        for match in (
            fs.globStatus(_resolve_path(spark, f"{level_glob}/{pattern}")[1]) or ()
        ):
            if match.isDirectory():
                yield match.getPath().toUri().getPath().split("/", root_depth + 1)[-1]
        level_glob += "/*"


def get_file_signature(spark: SparkSession, path: str) -> str | None:
    """Return a file's size and modification time as a change-detection signature, or None for a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getLen()} bytes, {status.getModificationTime()}"
        if status.isFile()
        else None
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a file or directory, and rename it to ``path`` if the block succeeds.

    Existing output is moved to a hidden backup ending in '.replaced' and is never deleted, so ``path`` holds complete
    output except between the two renames. Directory renames on object stores are not atomic; readers that need
    atomicity should use a versioned table.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    temp_prefix = f"{hadoop_path.getParent().toString().rstrip('/')}/.{hadoop_path.getName()}.{uuid.uuid4().hex}"
    yield f"{temp_prefix}.unfinished"
    staging_path, backup_path = (
        _resolve_path(spark, f"{temp_prefix}.{suffix}")[1]
        for suffix in ("unfinished", "replaced")
    )
    target_exists = fs.exists(hadoop_path)
    if target_exists and not fs.rename(hadoop_path, backup_path):
        raise CheckFailed(
            f"{path} cannot be set aside; the new result is in {temp_prefix}.unfinished"
        )
    if not fs.rename(staging_path, hadoop_path):
        if target_exists:
            fs.rename(backup_path, hadoop_path)
        raise CheckFailed(
            f"{path} cannot be replaced; the new result is in {temp_prefix}.unfinished"
        )


def list_leftover_outputs(spark: SparkSession, folder: str) -> list[str]:
    """List the backup and staging paths that ``replacing`` has left in a directory."""
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if _TEMP_PATH_PATTERN.fullmatch(name)
    ]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(
                content, ensure_ascii=False, default=_to_json_compatible
            ).encode()
        )
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> bool:
    """Create a small JSON file atomically via rename. If ``path`` exists, leave it unchanged and return False."""
    staging_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    write_json(spark, staging_path, content)
    fs, hadoop_path = _resolve_path(spark, path)
    return not fs.exists(hadoop_path) and fs.rename(
        _resolve_path(spark, staging_path)[1], hadoop_path
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise InputError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError as error:
        raise InputError(f"{path} was not written completely") from error
    finally:
        stream.close()


def _to_json_compatible(value: Any) -> Any:
    """Convert NumPy arrays to lists and other non-serializable values, such as dates, to strings."""
    return value.tolist() if isinstance(value, np.ndarray) else str(value)
