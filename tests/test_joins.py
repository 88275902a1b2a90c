import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from palmares.operators.joins import (
    HotKeys,
    join_many_to_many,
    lookup_join,
    lookup_join_all,
    selective_lookup_join,
    aggregate_and_lookup,
    prefilter_by_keys,
)
from palmares.operators.sketches import heavy_hitters
from palmares.session import temporary_settings
from tests.support import collect_row_counts

NUM_TASKS = 16


@pytest.fixture(autouse=True)
def many_tasks(spark, as_on_a_cluster):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(NUM_TASKS)}):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id DIV 6 END"
    return spark.range(9000).selectExpr("id", f"{key} AS key")


@pytest.fixture
def table(spark):
    return spark.range(1000).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, table, how):
    assert collect_row_counts(
        lookup_join(facts, table, "key", how)
    ) == collect_row_counts(facts.join(table, "key", how))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_join_with_small_fact_table_matches_plain_join(spark, table, how):
    small_facts = spark.range(995, 1005).selectExpr("id", "nullif(id, 996) AS key")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert collect_row_counts(
            lookup_join(small_facts, table, "key", how)
        ) == collect_row_counts(small_facts.join(table, "key", how))


def test_lookup_join_avoids_skew_from_hot_and_null_keys(facts, table):
    assert max_partition_fraction(facts.join(table, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(facts, table, "key")) < 2 / NUM_TASKS


@pytest.mark.parametrize("last", ["key", "other"])
def test_lookup_join_all_avoids_skew_on_each_join_key(facts, table, last):
    facts = facts.withColumn("other", expr("IF(id % 2 = 0, 11, id % 1000)"))
    lookups = [(table, "key"), (table.toDF("other", "more"), "other")]
    joined = lookup_join_all(facts, sorted(lookups, key=lambda pair: pair[1] == last))
    expected = facts.join(*lookups[0], "left").join(*lookups[1], "left")
    assert collect_row_counts(joined.select(*expected.columns)) == collect_row_counts(
        expected
    )
    assert max_partition_fraction(joined) < 2 / NUM_TASKS


def test_inaccurate_key_distribution_does_not_change_join_result(facts, table):
    proxy_df = facts.withColumn("key", lit(9).cast("bigint"))
    joined = lookup_join(facts, table, "key", keys_like=proxy_df)
    assert collect_row_counts(joined) == collect_row_counts(
        facts.join(table, "key", "left")
    )


def test_lookup_join_supports_different_integer_key_types(facts, table):
    table = table.withColumn("key", col("key").cast("int"))
    assert collect_row_counts(lookup_join(facts, table, "key")) == collect_row_counts(
        facts.join(table, "key", "left")
    )


def test_lookup_join_rejects_full_outer_join(facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, table, "key", "full")


def test_many_to_many_join_avoids_skew_on_either_side(spark):
    left = spark.range(300).selectExpr(
        "id AS l", "IF(id < 100, 1, IF(id < 200, 250, id)) AS key"
    )
    right = spark.range(300).selectExpr(
        "id AS r", "IF(id < 100, 1, IF(id < 200, 260, id)) AS key"
    )
    joined = join_many_to_many(left, right, "key")
    assert collect_row_counts(joined) == collect_row_counts(left.join(right, "key"))
    assert max_partition_fraction(joined) < 2 / NUM_TASKS


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    table = spark.range(10**6)
    few_keys = spark.range(3)
    many_keys = spark.range(50_000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert prefilter_by_keys(table, few_keys).count() == 3
        assert prefilter_by_keys(table, many_keys) is table


def test_uniform_and_empty_tables_have_no_hot_keys(table):
    assert not HotKeys.find(table, ["key"])[0].lanes
    assert not HotKeys.find(table.filter("value < 0"), ["key"])[0].lanes


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark, order):
    total, inverse_frequency = 200_000, 200
    value_expr = "IF(id < 45000, CAST(sqrt(id / 18) AS bigint), id) AS value"
    df = spark.range(total).orderBy(expr(order)).selectExpr(value_expr)
    exact = dict(df.groupBy("value").count().filter("count > 1").collect())
    estimated = dict(
        heavy_hitters(df, "value", inverse_frequency)
        .select("value", "n_rows")
        .collect()
    )
    threshold = total / inverse_frequency
    assert (
        set()
        < {value for value, n in exact.items() if n >= threshold}
        <= set(estimated)
    )
    assert all(0 <= n - exact[value] < threshold / 3 for value, n in estimated.items())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_lookup_join_matches_plain_join(spark, facts, table, how):
    table = table.withColumn("key", col("key").cast("int"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        actual = collect_row_counts(selective_lookup_join(facts, table, "key", how))
    assert actual == collect_row_counts(facts.join(table, "key", how))


def test_aggregate_and_lookup_avoids_skew_from_hot_and_null_keys(facts, table):
    facts = facts.withColumn("lot", col("id") % 2000)
    group_cols = ["key", "lot"]
    min_id = F.min("id").alias("id")
    actual = aggregate_and_lookup(facts, group_cols, [min_id], table, "key")
    assert collect_row_counts(actual) == collect_row_counts(
        facts.groupBy(*group_cols).agg(min_id).join(table, "key", "left")
    )
    assert max_partition_fraction(actual) < 2 / NUM_TASKS
