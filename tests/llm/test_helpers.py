from collections import Counter

from pyspark.sql.functions import col, floor, lit, spark_partition_id

from palmares.llm import bounds, pieces
from palmares.llm.columns import lower_ascii
from palmares.llm.prefix_sums import BlockOrder, running_totals, tied_running_totals
from palmares.session import temporary_settings
from palmares.sources.scratch import stage
from tests.llm.support import get_executed_plan


def test_running_totals_match_reference_and_balance_skewed_group(
    spark, as_on_a_cluster
):
    df = spark.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 7) AS g", "id % 5 AS v"
    )
    order = BlockOrder(floor(col("id") / 50), ["id"])
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        totals_df = running_totals(df, "sums", "g", order, {"v": col("v")})
        rows = sorted(totals_df.withColumn("task", spark_partition_id()).collect())
    expected_totals = Counter()
    for row in rows:
        assert row.sums.before.v == expected_totals[row.g]
        expected_totals[row.g] += row.v
    assert all(row.sums.total.v == expected_totals[row.g] for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1.5 * 6000 / 8


def test_tied_running_totals_spread_skewed_block_across_partitions(
    spark, as_on_a_cluster
):
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        "0 AS g", "IF(id % 2 = 0, 7, id) AS at", "'mine' AS _slot"
    )
    order = BlockOrder(floor(col("at") / 100), ["at"])
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        totals_df = tied_running_totals(df, "sums", "g", order, {"n": lit(1)})
        assert totals_df.columns == [*df.columns, "sums"]
        result = totals_df.select(
            "sums.before.n", "at", spark_partition_id().alias("task")
        ).toArrow()
    positions, values, partition_ids = result.sort_by("n").to_pydict().values()
    assert positions == list(range(num_rows)) and values == sorted(values)
    assert max(Counter(partition_ids).values()) < 2 * num_rows / 8


def test_stratified_sample_respects_limit_and_keeps_every_class(spark):
    rows = [("many", f"text {n}") for n in range(3000)] + [("copied", "same")] * 3000
    df = spark.createDataFrame(
        [*rows, (None, "x"), ("few", "y")], "label string, text string"
    )
    sample = bounds.sample_per_class(df, col("label"), 100).collect()
    assert Counter(row.label for row in sample) == {"many": 100, "copied": 1, "few": 1}
    resampled_df = bounds.sample_per_class(df.repartition(5), col("label"), 100)
    assert sorted(resampled_df.collect()) == sorted(sample)


def test_broadcasts_only_within_row_limit(spark, as_on_a_cluster, monkeypatch):
    ids_df = stage(spark.range(100))
    assert "Broadcast" in get_executed_plan(
        spark.range(9).join(bounds.broadcast_if_small(ids_df), "id")
    )
    monkeypatch.setattr(bounds, "MAX_BROADCAST_ROWS", 99)
    assert "Broadcast" not in get_executed_plan(
        spark.range(9).join(bounds.broadcast_if_small(ids_df), "id")
    )


def test_lowercases_only_ascii_letters(spark):
    df = spark.createDataFrame([("AbI",), ("ÉAİΣK",), (None,)], "text string")
    assert [row[0] for row in df.select(lower_ascii("text")).collect()] == [
        "abi",
        "ÉaİΣk",
        None,
    ]


def test_chunks_cover_text_without_splitting_words():
    text = "seven77 " * 100_000 + "x" * 600_000
    chunks = list(pieces.chunk_text(text))
    assert len(chunks) > 3
    assert all(text.startswith(chunk, offset) for offset, chunk in chunks)
    assert [word for _, chunk in chunks for word in chunk.split()] == text.split()
