"""Distributed file listing, so that neither the driver nor a single task has to walk a whole directory tree."""

import re
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from areashift.functions.sql import literal, aliased_exprs
from areashift.operators.columns import union_all
from areashift.runtime import materialize, small_table
from areashift.sources import files

FOLDERS_PER_TASK = 256

# File and directory names that Spark's readers ignore.
HIDDEN_NAME_PATTERN = (
    r"(?:\.[^/]*|_(?!metadata|common_metadata)[^=/]*|[^/]*\._COPYING_)"
)
_FINGERPRINT_EXPR = "concat_ws(' files, ', string(count(*)), hex(bit_xor(xxhash64(path, bytes, modified))))"
_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "modified": pa.int64()}
)


def list_files(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """List the relative ``path``, ``bytes`` and ``modified`` time of all files under ``root``, including hidden ones.

    Executors walk the tree. Each task lists its assigned directories plus up to ``folders_per_task`` subdirectories,
    and returns the rest to be repartitioned for the next round. If only Hadoop can access the file system, hidden
    directories are found by globbing one level at a time, and Spark's parallel listing does the rest.
    """
    root_uri = re.sub("^s3a:", "s3:", files.address(spark, root))
    if not _arrow_can_list(root_uri):
        hidden_dirs = (
            path
            for path in files.find_folders(spark, root, "{.*,_*,*._COPYING_}")
            if _is_hidden(path)
        )
        return list_visible_files(spark, root, list(hidden_dirs))

    def walk_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        base_path = base_path.rstrip("/") + "/"
        dir_budget = folders_per_task
        dir_queue = deque(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        while dir_queue:
            entries = []
            for entry in fs.get_file_info(
                FileSelector(base_path + dir_queue.popleft(), allow_not_found=True)
            ):
                path = entry.path.removeprefix(base_path)
                if entry.is_file:
                    entries.append(
                        {
                            "path": path,
                            "bytes": entry.size,
                            "modified": entry.mtime_ns // 10**6,
                        }
                    )
                elif (
                    entry.type == FileType.Directory
                    and (dir_budget := dir_budget - 1) >= 0
                ):
                    dir_queue.append(path)
                elif entry.type == FileType.Directory:
                    entries.append({"path": path})
            yield pa.RecordBatch.from_pylist(entries, _FILE_ENTRY_SCHEMA)

    listing_dfs = []
    pending_dirs_df = small_table(spark, [("",)], "path string")
    while True:
        entries_df = materialize(
            pending_dirs_df.mapInArrow(
                walk_dirs, "path string, bytes long, modified long"
            )
        )
        listing_dfs.append(entries_df.filter("bytes IS NOT NULL"))
        pending_dirs_df = entries_df.filter("bytes IS NULL")
        if pending_dirs_df.isEmpty():
            return union_all(listing_dfs)
        pending_dirs_df = pending_dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )


def list_visible_files(
    spark: SparkSession, root: str, hidden_dirs: Sequence[str] = ()
) -> DataFrame:
    """List non-empty files visible to Spark under ``root`` and ``hidden_dirs``, with the schema of ``list_files``."""
    files_df = spark.read.load(
        build_read_paths(root, hidden_dirs), "binaryFile", recursiveFileLookup=True
    )
    root_pattern = literal(
        f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{files.depth(spark, root)}}}/?"
    )
    return files_df.selectExpr(
        f"regexp_replace(path, {root_pattern}, '') AS path",
        "length AS bytes",
        "unix_millis(modificationTime) AS modified",
    )


def find_hidden_folders(listing_df: DataFrame) -> list[str]:
    """Return the hidden directories a reader needs, in addition to the root, to read every listed file exactly once."""
    innermost_df = listing_df.selectExpr(
        f"regexp_extract(path, {literal(f'(?s)^((?:.*/)?{HIDDEN_NAME_PATTERN})/')}) AS folder"
    )
    return sorted(
        row.folder for row in innermost_df.filter("folder != ''").distinct().collect()
    )


def build_read_paths(root: str, hidden_dirs: Sequence[str]) -> list[str]:
    """Return glob-escaped input paths for ``root`` and its ``hidden_dirs``."""
    return [
        files.escape_glob(path)
        for path in [root, *(f"{root}/{subdir}" for subdir in hidden_dirs)]
    ]


def compute_fingerprint(listing_df: DataFrame) -> str:
    """Return a fingerprint that detects added, deleted, renamed or rewritten files but ignores the root's location."""
    return listing_df.selectExpr(_FINGERPRINT_EXPR).first()[0]


def compute_group_fingerprints(
    listing_df: DataFrame, group_expr: str
) -> dict[str, str]:
    """Return a fingerprint for each value of the SQL expression ``group_expr``, which must have low cardinality."""
    return dict(
        listing_df.groupBy(*aliased_exprs(group=group_expr))
        .agg(*aliased_exprs(fingerprint=_FINGERPRINT_EXPR))
        .collect()
    )


def _is_hidden(path: str) -> bool:
    return bool(re.fullmatch(HIDDEN_NAME_PATTERN, path.rpartition("/")[2]))


def _arrow_can_list(uri: str) -> bool:
    try:
        fs, base_path = FileSystem.from_uri(uri)
        return fs.get_file_info(base_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False
