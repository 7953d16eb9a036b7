import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from areashift.plans.registry import QUERIES
from areashift.plans.study import Study
from areashift.runtime import small_table
from areashift.session import local_session
from areashift.sources.warehouse import Warehouse
from tests.expected import DuckDbReference
from tests.made_up import EdgeCaseDataset


@dataclass(frozen=True)
class Dataset:
    """A test dataset: raw tables, a warehouse prebuilt with the layers most queries share, and the expected results."""

    folder: str
    warehouse: Warehouse
    sql: DuckDbReference

    @classmethod
    def prepare(
        cls, spark: SparkSession, folder: str, warehouse_dir: Path
    ) -> "Dataset":
        study = Study(spark, folder, str(warehouse_dir))
        for layer in ("panel", "crosswalk", "gold", "enriched_gold"):
            study.provide(layer)
        return cls(folder, study.warehouse, DuckDbReference(folder))

    def run(self, query: str) -> DataFrame:
        return QUERIES[query](self.warehouse.spark, self.folder, self.warehouse.root)

    def by_area(self, query: str) -> pd.DataFrame:
        return (
            self.run(query)
            .toArrow()
            .to_pandas()
            .sort_values("area_id", kind="stable", ignore_index=True)
        )

    def expected_by_area(self, statement: str) -> pd.DataFrame:
        return (
            self.sql.table(statement)
            .to_pandas()
            .sort_values("area_id", ignore_index=True)
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark) -> Callable[[Iterable[Sequence], str], DataFrame]:
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return EdgeCaseDataset().write(tmp_path_factory.mktemp("odd_town"))


@pytest.fixture(scope="session")
def sample(spark, data_root, tmp_path_factory) -> Dataset:
    return Dataset.prepare(
        spark, f"{data_root}/sf0.01", tmp_path_factory.mktemp("sample_warehouse")
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir, tmp_path_factory) -> Dataset:
    return Dataset.prepare(spark, odd_dir, tmp_path_factory.mktemp("odd_warehouse"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def dataset(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[DataFrame]:
    """Record the DataFrames that are checkpointed during a test."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    return checkpointed_dfs
