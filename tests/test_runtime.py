"""Test checkpoint directory selection and concurrent Spark actions."""

import pickle
from unittest.mock import MagicMock

import pytest

from areashift.errors import InputError
from areashift.runtime import (
    SharedResourceLimiter,
    checkpoint_root,
    run_concurrently,
    materialize,
    new_scratch_path,
)
from areashift.session import ensure_checkpoint_dir


def make_stub_session(master, checkpoint_dir, warehouse_dir="hdfs:///tables"):
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set."""
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": warehouse_dir,
    }.get
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared")
    checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    session = make_stub_session(master, None)
    ensure_checkpoint_dir(session)
    checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///tables/checkpoints"
    )


def test_cluster_rejects_checkpoints_in_local_warehouse_dir():
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        checkpoint_root(
            make_stub_session("yarn", None, "file:/home/job/spark-warehouse")
        )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "test")
    second = new_scratch_path(spark, "test")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "source"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "source")))
    spark.range(0).write.parquet(str(tmp_path / "source"), "overwrite")
    assert materialized_df.count() == 5


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
    ) == [3, "caller"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_limiter_allows_concurrent_reservations_within_limit_and_releases_on_failure():
    limiter = SharedResourceLimiter()
    with pytest.raises(InputError), limiter.share(4, limit=10), limiter.share(
        6, limit=10
    ):
        raise InputError("no areas")
    with limiter.share(11, limit=10):
        pass


def test_limiter_is_picklable():
    assert isinstance(
        pickle.loads(pickle.dumps(SharedResourceLimiter())), SharedResourceLimiter
    )
