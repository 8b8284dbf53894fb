"""Joins split a number that half of all edges touch, instead of leaving it to one task."""

import pytest
from pyspark.sql import functions as F

from ringlens.operators import behaviour

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "1k",
}
HUB = "13700000000"


@pytest.fixture
def strict(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def numbers(start):
    return F.format_string("138%08d", F.col("id") + start)


def hub_graph(spark, n=30_000):
    """Undirected pairs of which half belong to one number."""
    hub = spark.range(n).select(numbers(0).alias("a"), F.lit(HUB).alias("b"))
    others = spark.range(n).select(numbers(1).alias("a"), numbers(0).alias("b"))
    return hub.unionByName(others).select("*", F.lit(60).cast("bigint").alias("calltime_sum"), F.lit(3).cast("bigint").alias("calltime_cnt"))


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_an_owner_who_is_called_by_everybody(strict):
    rows = strict.range(30_000).select(numbers(0).alias("user_mobile"), F.lit(HUB).alias("call_other_number"))
    rows = rows.union(strict.createDataFrame([(HUB, "13800000001")], rows.schema))
    start = F.format_string("2024-01-01 00:00:%02d", F.pmod(F.hash("user_mobile"), F.lit(60)))
    calls = rows.select("*", start.alias("call_start_time"), F.lit(5).cast("bigint").alias("call_time"), F.lit("主叫").alias("call_type_name"))
    assert "skew=true" in final_plan(behaviour.cross_check(calls))
