"""A key holding a third of all rows is spread over many tasks, and answers stay exact."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyfold.functions.text import hour_start
from keyfold.operators import aggregate as A
from keyfold.operators import folds
from keyfold.operators.order import with_sorted_positions


@pytest.fixture()
def uncoalesced(spark):
    """Keep every shuffle partition, so small test data still shows how work is split."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


@pytest.fixture()
def skewed(spark):
    # made-up feed: one hot key with a third of the rows, spread over 300 hours
    start = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(30000):
        key = "hot" if i % 3 == 0 else f"k{i % 997}"
        rows.append((i, key, (i * 7919) % 1000 - 500, start + dt.timedelta(seconds=36 * i)))
    return spark.createDataFrame(rows, "pair_id bigint, k string, v bigint, emitted_at timestamp_ntz")


def test_hot_key_positions_are_numbered_by_many_tasks(spark, skewed, uncoalesced):
    positioned = folds.ordered_positions(skewed, ["k"], ["emitted_at", "pair_id"])
    hot = positioned.where("k = 'hot'").select("_i", "_n", F.spark_partition_id().alias("p"))
    assert hot.select("p").distinct().count() > 1
    assert sorted(r._i for r in hot.collect()) == list(range(10000))
    assert {r._n for r in hot.select("_n").distinct().collect()} == {10000}


def test_a_hot_key_within_one_hour_is_numbered_by_many_tasks(spark, skewed, uncoalesced):
    at_once = skewed.withColumn("emitted_at", F.lit(dt.datetime(2026, 3, 2)).cast("timestamp_ntz"))
    positioned = folds.ordered_positions(at_once, ["k"], ["emitted_at", "pair_id"]).where("k = 'hot'")
    shares = [r["count"] for r in positioned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 10000 and max(shares) < 10000
    assert [r._i for r in positioned.orderBy("pair_id").collect()] == list(range(10000))


def test_hot_key_fold_is_exact(spark, skewed):
    positioned = folds.ordered_positions(skewed, ["k"], ["emitted_at", "pair_id"])
    got = folds.sliced_first_minus_rest(positioned, ["k"], "v", 8).where("k = 'hot'").first().result
    values = [r.v for r in skewed.where("k = 'hot'").orderBy("emitted_at", "pair_id").collect()]
    n = len(values)
    slices = [[v for i, v in enumerate(values) if ((i + 1) * 8 - 1) // n == s] for s in range(8)]
    parts = [s[0] - sum(s[1:]) for s in slices if s]
    assert got == parts[0] - sum(parts[1:])


def test_hot_key_concatenation_is_split_by_hour(spark, skewed):
    out = A.concat_in_order(skewed.withColumn("txt", F.col("v").cast("string")), ["k"], "txt",
                            ["emitted_at", "pair_id"], hour_start("emitted_at")).where("k = 'hot'").first()
    expected = "".join(str(r.v) for r in skewed.where("k = 'hot'").orderBy("emitted_at", "pair_id").collect())
    assert (out.n_parts, out.joined) == (10000, expected)


def test_a_run_of_equal_sort_keys_spans_partitions(spark, skewed, uncoalesced):
    ordered = with_sorted_positions(skewed.select("k", "pair_id"), [F.col("k"), F.col("pair_id")])
    hot = ordered.where("k = 'hot'").select("pos", F.spark_partition_id().alias("p"))
    assert hot.select("p").distinct().count() > 1
    positions = sorted(r.pos for r in hot.collect())
    assert positions == list(range(positions[0], positions[0] + 10000))
