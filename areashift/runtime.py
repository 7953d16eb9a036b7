"""Spark runtime utilities: shared scratch directory, checkpoints, concurrent jobs and small tables."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areashift.errors import InputError
from areashift.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def checkpoint_root(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, the folder lies in the session's SQL warehouse, which a cluster must share as well.
    By default that is a folder on the driver, so a cluster refuses one on a local file system.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if (
            not configured_dir
            and warehouse_dir.startswith("file:")
            and not sc.master.startswith("local")
        ):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or f"{warehouse_dir}/checkpoints")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss, and truncate its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, partition: str | None = None, **options: str | int
) -> DataFrame:
    """Materialize ``df`` as Parquet, so that later scans of a large table can prune columns and partitions.

    The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.options(**options).parquet(path, partitionBy=partition)
    files.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


class SharedResourceLimiter:
    """A weighted semaphore for a resource shared by concurrent jobs, such as the executor cache."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = threading.Condition()

    def __reduce__(self) -> tuple:
        """Pickle as a fresh instance, since task closures may reference a limiter and locks are not serializable."""
        return type(self), ()

    @contextmanager
    def share(self, amount: int, limit: int) -> Iterator[None]:
        """Block until ``amount`` can be reserved without total usage exceeding ``limit``, and release it on exit.

        A request larger than ``limit`` waits until the resource is idle and then runs exclusively.
        """
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or self._taken + amount <= limit
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or report rows, using Arrow so that the planner knows its size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a list of column names. Raise ``InputError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"expected at most {limit} {description}")
    return rows
