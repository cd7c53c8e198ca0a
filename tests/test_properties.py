"""Properties: the Python and Column paths agree, answers do not depend on
partitioning, folds agree with a literal Python fold, names parse back, and
the approximate jobs stay inside their error bounds."""

from __future__ import annotations

import functools
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyfold.functions.numbers import ONES, TENS, spell
from keyfold.operators import approx, callbacks, folds
from keyfold.plans import lines, numbers, pairs


def test_python_flat_map_equals_column_flat_map(spark, odd_dir):
    python = {(r.token, r["count"]) for r in pairs.kv_custom_flat_map(spark, odd_dir).collect()}
    column = {(r.token, r["count"]) for r in pairs.kv_column_flat_map(spark, odd_dir).collect()}
    assert python == column


def test_python_reduce_equals_builtin_xor(spark, odd_dir):
    python = {(r.k, r.x) for r in pairs.kv_custom_xor_by_key(spark, odd_dir).collect()}
    df = pairs.kv_pairs(spark, odd_dir)
    builtin = {(r.k, r.x) for r in df.groupBy("k").agg(F.bit_xor("pair_id").alias("x")).collect()}
    assert python == builtin


def test_python_reduce_of_struct_values(spark):
    # made-up (sum, count) pairs, reduced by a user function on tuples
    rows = [(k % 3, (k, 1)) for k in range(100)]
    df = spark.createDataFrame(rows, "k int, v struct<s:bigint,c:bigint>")

    def add(a, b):
        return a[0] + b[0], a[1] + b[1]

    out = {r.k: tuple(r.result) for r in callbacks.python_reduce(df, ["k"], "v", add).collect()}
    assert out == {j: (sum(k for k in range(100) if k % 3 == j), len([k for k in range(100) if k % 3 == j]))
                   for j in range(3)}


@pytest.mark.parametrize("partitions", [1, 2, 16])
def test_ordered_fold_ignores_partitioning(spark, odd_dir, partitions):
    expected = numbers.ordered_subtract_fold(spark, odd_dir, partitions=10).first()
    assert numbers.ordered_subtract_fold(spark, odd_dir, partitions=partitions).first() == expected


def test_python_reduce_ignores_partitioning(spark, odd_dir):
    df = pairs.kv_pairs(spark, odd_dir)
    one = {tuple(r) for r in callbacks.python_reduce(df.repartition(1), ["k"], "pair_id", lambda a, b: a ^ b).collect()}
    many = {tuple(r) for r in callbacks.python_reduce(df.repartition(13), ["k"], "pair_id", lambda a, b: a ^ b).collect()}
    assert one == many


def _tree_fold(values, fan_in):
    rounds = 0
    while len(values) > 1:
        values = [functools.reduce(lambda a, b: a - b, values[i:i + fan_in]) for i in range(0, len(values), fan_in)]
        rounds += 1
    return values[0], rounds


@pytest.mark.parametrize("fan_in", [2, 3, 16, 40])
def test_tree_fold_equals_literal_rounds(spark, fan_in):
    rng = random.Random(fan_in)
    groups = {g: [rng.randint(-10**6, 10**6) for _ in range(rng.choice([1, 2, 5, 17, 100, 300]))] for g in range(6)}
    rows = [(g, i, v) for g, vs in groups.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "g int, pos int, v bigint")
    positioned = folds.ordered_positions(df, ["g"], ["pos"])
    got = {r.g: (r.result, r.rounds) for r in folds.tree_first_minus_rest(positioned, ["g"], "v", fan_in).collect()}
    assert got == {g: _tree_fold(vs, fan_in) for g, vs in groups.items()}


def test_sliced_fold_equals_literal_slices(spark):
    rng = random.Random(7)
    values = [rng.randint(-1000, 1000) for _ in range(97)]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "g int, pos int, v bigint")
    positioned = folds.ordered_positions(df, ["g"], ["pos"])
    for p in (1, 2, 5, 13, 97, 150):
        cut = [[v for i, v in enumerate(values) if ((i + 1) * p - 1) // len(values) == s] for s in range(p)]
        parts = [functools.reduce(lambda a, b: a - b, c) for c in cut if c]
        expected = functools.reduce(lambda a, b: a - b, parts)
        assert folds.sliced_first_minus_rest(positioned, ["g"], "v", p).first().result == expected


def _parse(words: str) -> int:
    small = {w: i for i, w in enumerate(ONES)} | {w: 10 * i for i, w in enumerate(TENS) if w}
    total, block = 0, 0
    for w in words.split():
        if w == "hundred":
            block *= 100
        elif w == "thousand":
            total, block = total + block * 1000, 0
        elif w == "million":
            total, block = total + block * 1_000_000, 0
        elif w != "and":
            block += small[w]
    return total + block


def test_spelled_numbers_parse_back(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 999_999_999) for _ in range(3000)] + [0, 1, 10, 19, 20, 100, 101, 110, 1000, 1_000_000]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    for r in df.select("n", spell("n").alias("w")).collect():
        assert _parse(r.w) == r.n
        assert "  " not in r.w and r.w == r.w.strip()
        assert r.n == 0 or "zero" not in r.w


def test_sorted_positions_are_dense_and_ordered(spark, odd_dir):
    out = pairs.kv_sort_pairs(spark, odd_dir).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, len(out) + 1))
    keys = [((r.k is not None), r.k or "", (r.v is not None), r.v or 0) for r in out]
    assert keys == sorted(keys)


def test_quantiles_within_rank_error(spark, odd_dir):
    values = sorted(r.n for r in numbers.numbers(spark, odd_dir).where("n IS NOT NULL").collect())
    n = len(values)
    for r in numbers.number_approx_quantiles(spark, odd_dir).collect():
        target = -(-int(round(r.q * 10**6)) * n // 10**6)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_key_estimates_within_five_percent(spark, odd_dir):
    df = pairs.kv_pairs(spark, odd_dir)
    exact = {r.producer: r.c for r in df.groupBy("producer").agg(F.count_distinct("k").alias("c")).collect()}
    exact[None] = df.agg(F.count_distinct("k")).first()[0]
    for r in pairs.kv_approx_distinct_keys(spark, odd_dir).collect():
        assert abs(r.n_keys_est - exact[r.producer]) <= 0.05 * exact[r.producer]


def test_distinct_value_estimates_per_key(spark, odd_dir):
    df = pairs.kv_pairs(spark, odd_dir)
    exact = {r.k: r.c for r in df.groupBy("k").agg(F.count_distinct("v").alias("c")).collect()}
    for r in pairs.kv_approx_distinct_values_by_key(spark, odd_dir).collect():
        e = exact[r.k]
        assert abs(r.n_distinct_est - e) <= (1 if e < 20 else 0.05 * e)


def test_heavy_hitters_bounds(spark, odd_dir):
    counts = {r.token: r.freq for r in lines.word_count(spark, odd_dir).collect()}
    total = sum(counts.values())
    reported = {r.token: r.freq_est for r in lines.word_approx_heavy_hitters(spark, odd_dir).collect()}
    assert {t for t, c in counts.items() if c > 0.01 * total} <= set(reported)
    assert all(counts[t] >= 0.005 * total and abs(reported[t] - counts[t]) <= 0.001 * total for t in reported)


def test_approx_distinct_of_nothing_is_zero(spark):
    df = spark.createDataFrame([("a", None)], "p string, k string")
    assert approx.approx_distinct(df, "k", ["p"], with_total=True).where("p = 'a'").first()[1] == 0


def test_positions_match_a_plain_window(spark, odd_dir):
    df = pairs.kv_pairs(spark, odd_dir).where("v IS NOT NULL")
    by_key = Window.partitionBy("k")
    plain = df.withColumns({"_i": F.row_number().over(by_key.orderBy(*pairs.ORDER)) - 1, "_n": F.count("*").over(by_key)})
    split = pairs.positioned_values(df)
    cols = ["pair_id", "_i", "_n"]
    a = {tuple(r) for r in plain.select(*cols).collect()}
    b = {tuple(r) for r in split.select(*cols).collect()}
    # replays share (emitted_at, pair_id), so compare the position sets per pair
    assert {(p, n) for p, _, n in a} == {(p, n) for p, _, n in b}
    assert sorted(i for _, i, _ in a) == sorted(i for _, i, _ in b)


def test_positions_never_need_a_global_window(spark, odd_dir):
    plan = pairs.kv_sort_pairs(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_python_reduce_with_early_flushes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(callbacks, "MAP_SIDE_KEYS", 3)
    monkeypatch.setattr(callbacks, "OUTPUT_ROWS", 5)
    df = pairs.kv_pairs(spark, odd_dir)
    got = {tuple(r) for r in callbacks.python_reduce(df, ["k"], "pair_id", lambda a, b: a ^ b).collect()}
    want = {tuple(r) for r in df.groupBy("k").agg(F.bit_xor("pair_id")).collect()}
    assert got == want


def test_run_time_reducer_equals_brute_force(spark, odd_dir):
    got = {r.k: (r.n_values, r.result) for r in pairs.kv_custom_reduce_any(spark, odd_dir).collect()}
    values: dict = {}
    for r in pairs.kv_pairs(spark, odd_dir).where("v IS NOT NULL").select("k", "v").collect():
        values.setdefault(r.k, []).append(r.v)
    assert got == {k: (len(vs), functools.reduce(math.gcd, vs)) for k, vs in values.items()}


def test_run_time_reducer_takes_any_function(spark, odd_dir):
    got = {r.k: r.result for r in pairs.kv_custom_reduce_any(spark, odd_dir, fn=max).collect()}
    df = pairs.kv_pairs(spark, odd_dir)
    want = {r.k: r.m for r in df.where("v IS NOT NULL").groupBy("k").agg(F.max("v").alias("m")).collect()}
    assert got == want


def test_python_reduce_without_keys_folds_all_partitions(spark):
    values = [7 * i % 101 - 50 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    rows = callbacks.python_reduce(df, [], "v", lambda a, b: a + b).collect()
    assert [r.result for r in rows] == [sum(values)]
