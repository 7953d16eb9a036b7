"""Tests that salted lookups match a plain join and spread a hot key across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from areashift.llm.tables import salted_lookup
from tests.expected import assert_same_rows


@pytest.mark.parametrize("hot", [7, None])
def test_salted_lookup_spreads_hot_key_across_partitions(table, settings, hot):
    settings(
        {
            "spark.sql.shuffle.partitions": 30,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [(row_id % 500 if row_id % 3 else hot, row_id) for row_id in range(6000)]
    lookup = {key: f"entry {key}" for key in range(400)}
    result_df = salted_lookup(
        table(rows, "key int, id int"),
        table(lookup.items(), "key int, note string"),
        "key",
        "id",
    )
    result_rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in result_rows],
        [(key, row_id, lookup.get(key)) for key, row_id in rows],
    )
    assert max(Counter(row.task for row in result_rows).values()) < 1000
