"""Reports over the pair feed against plain Python, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from keyfold.operators import folds
from keyfold.operators.commuting import order_sensitivity, shortest_repeated
from keyfold.operators.ranking import link_rank
from keyfold.plans import feed, grid, suite
from keyfold.plans.pairs import kv_pairs
from keyfold.sinks.results import current_result, replace_result

WHITE_SPACE = " \t\n\x0b\x0c\r\x85\xa0                　"


# --- order of values -------------------------------------------------------------------------

REDUCE = {"add": lambda a, b: a + b, "subtract": lambda a, b: a - b, "concat": lambda a, b: a + b,
          "first": lambda a, b: a, "constant": lambda a, b: "hello"}

GROUPS = [[], [(None, None)], [(3, "a")], [(3, "a"), (3, "a")], [(3, "ab"), (4, "abab"), (None, "")], [(1, "ab"), (1, "ba")],
          [(2, "aa"), (2, "aaa"), (2, "a")], [(0, ""), (0, "")], [(5, ""), (5, "x")], [(5, "x "), (6, "x")], [(7, "é"), (7, "é")],
          [(-1, "xyx"), (1, "xyxxyx"), (0, "xyx")], [(9, "🙂🙂"), (9, "🙂"), (None, None)], [(2**62, "q"), (2**62, "q"), (2**62, None)]]


def test_sensitivity_matches_all_orders(spark):
    rows = [(None if i == 3 else f"k{i}", v, t) for i, group in enumerate(GROUPS) for v, t in group]
    found = {(r.k, r.reducer): (r.n_values, r.sensitive) for r in order_sensitivity(
        spark.createDataFrame(rows, "k string, v bigint, txt string").repartition(3), ["k"], "v", "txt").collect()}
    want = {}
    for i, group in enumerate(GROUPS):
        for name, reducer in REDUCE.items():
            values = [x for x in (r[0 if name in ("add", "subtract") else 1] for r in group) if x is not None]
            if values:
                results = {_fold(reducer, order) for order in itertools.permutations(values)}
                want[None if i == 3 else f"k{i}", name] = len(values), len(results) > 1
    assert found == want


def _fold(reducer, values):
    result = values[0]
    for v in values[1:]:
        result = reducer(result, v)
    return result


def test_shortest_repeated_text(spark):
    texts = ["a", "aa", "abab", "aba", "", None, "🙂é🙂é", "abcabcab", "x" * 5000, "ab" * 3000 + "a"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", shortest_repeated(F.col("t")).alias("u")).collect()
    for t, unit in rows:
        assert unit == (next(t[:n] for n in range(1, len(t) + 1) if len(t) % n == 0 and t[:n] * (len(t) // n) == t) if t else None)


def test_audit_always_has_five_rows_and_lists_the_sensitive_keys(spark, odd_dir, tmp_path):
    out = str(tmp_path / "audit")
    counts = {r.reducer: (r.n_keys, r.n_sensitive) for r in feed.reducer_order_audit(spark, odd_dir, out).collect()}
    listed = {r.reducer: r["count"] for r in spark.read.parquet(out).groupBy("reducer").count().collect()}
    assert {name: n for name, (_, n) in counts.items()} == {name: listed.get(name, 0) for name in REDUCE}
    empty = tmp_path / "empty"
    kv_pairs(spark, odd_dir).limit(0).write.parquet(str(empty / "kv_pairs.parquet"))
    assert {tuple(r) for r in feed.reducer_order_audit(spark, str(empty)).collect()} == {(name, 0, 0) for name in REDUCE}


# --- totals and medians of keys that hold much of the table ---------------------------------------

@pytest.fixture(scope="module")
def skewed(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(i, None if i % 3 == 0 else f"k{i % 97}", None if i % 11 == 0 else i * 7919 % 1000 - 500 + (i == 30) * 2**62,
             start + dt.timedelta(seconds=i // 2)) for i in range(9000)]
    return spark.createDataFrame(rows, "pair_id bigint, k string, v bigint, at timestamp_ntz").repartition(7)


def by_key(df):
    groups = {}
    for r in sorted(df.collect(), key=lambda r: (r["at"], r.pair_id)):
        groups.setdefault(r.k, []).append(r)
    return groups


def test_running_totals(spark, skewed):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = folds.running_totals(skewed, ["k"], "v", ["at", "pair_id"])
        assert found.where("k is null").select(F.spark_partition_id()).distinct().count() > 1
        totals = {r.pair_id: int(r.running_total) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for rows in by_key(skewed).values():
        assert [totals[r.pair_id] for r in rows] == list(itertools.accumulate(r.v or 0 for r in rows))
    assert len(totals) == 9000


def test_medians(skewed):
    found = {r.k: r.median for r in folds.medians(skewed.where("v < 1000"), ["k"], "v", ["pair_id"]).collect()}
    for k, rows in by_key(skewed).items():
        values = sorted(r.v for r in rows if r.v is not None and r.v < 1000)
        assert found[k] == (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


# --- ranks ------------------------------------------------------------------------------------------

def plain_ranks(nodes, links, damping):
    """Rounds over all nodes, repeated until nothing changes."""
    out = {}
    for a, b in links:
        out.setdefault(a, []).append(b)
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(400):
        idle = sum(r for a, r in rank.items() if a not in out)
        new = dict.fromkeys(nodes, (1 - damping + damping * idle) / len(nodes))
        for a, targets in out.items():
            for b in targets:
                new[b] += damping * rank[a] / len(targets)
        rank = new
    return rank


def assert_ranks(found, nodes, links, damping=0.85):
    want = plain_ranks(nodes, links, damping)
    assert {r[0] for r in found} == set(nodes) and len(found) == len(nodes)
    assert abs(sum(r.rank for r in found) - 1) < 1e-9
    for r in found:
        assert r.rank == pytest.approx(want[r[0]], rel=1e-4)
        assert (r.n_in, r.n_out) == (sum(b == r[0] for _, b in links), sum(a == r[0] for a, _ in links))


def test_link_rank_of_hubs_rings_and_idle_nodes(spark, monkeypatch):
    monkeypatch.setattr("keyfold.operators.ranking.LINKS", 16)
    nodes = [f"n{i}" for i in range(200)]
    links = {("n0", n) for n in nodes[1:]} | {(n, "n1") for n in nodes[50:120]}  # a node linked to all, one that many link to
    links |= {("n2", "n3"), ("n3", "n2"), ("n4", "n4"), ("n5", "elsewhere"), ("elsewhere", "n5"), ("n6", None)}
    found = link_rank(spark.createDataFrame([(n,) for n in [*nodes, "n7", None]], "node string"),
                      spark.createDataFrame([*links, ("n2", "n3")], "source string, target string"), damping=0.5).collect()
    assert_ranks(found, nodes, [(a, b) for a, b in links if a != b and {a, b} <= set(nodes)], damping=0.5)


def test_link_rank_without_links_or_nodes(spark):
    links = spark.createDataFrame([], "source string, target string")
    assert [tuple(r) for r in link_rank(spark.createDataFrame([("a",)], "node string"), links).collect()] == [("a", 0, 0, 1.0)]
    assert link_rank(spark.createDataFrame([], "node string"), links).count() == 0


def test_link_rank_of_well_linked_nodes_takes_few_rounds(spark):
    nodes = [f"n{i}" for i in range(60)]
    chance = random.Random(5)
    links = [(a, b) for a in nodes for b in chance.sample(nodes, 20) if a != b]
    context = spark.sparkContext
    context.setJobGroup("well linked", "ranks of well linked nodes")
    try:
        found = link_rank(spark.createDataFrame([(n,) for n in nodes], "node string"),
                          spark.createDataFrame(links, "source string, target string")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert_ranks(found, nodes, links)
    # without dangling nodes, what is sent shrinks by 15% a round: sending all of it takes over 60 rounds of several jobs
    assert len(context.statusTracker().getJobIdsForGroup("well linked")) < 150


def fold(text):
    return unicodedata.normalize("NFC", text).strip(WHITE_SPACE).lower()


def test_key_mention_rank(spark, odd_dir):
    rows = kv_pairs(spark, odd_dir).select("k", "txt").collect()
    nodes = {fold(r.k) for r in rows if r.k is not None} - {""}
    space = str.maketrans(dict.fromkeys(WHITE_SPACE, " "))
    links = {(fold(r.k), fold(piece)) for r in rows if r.k is not None and r.txt for piece in r.txt.translate(space).split(" ") if piece}
    links = [(a, b) for a, b in links if a != b and a in nodes and b in nodes]
    assert_ranks(feed.key_mention_rank(spark, odd_dir).collect(), nodes, links)


# --- stored reports -------------------------------------------------------------------------------------

def test_a_second_run_replaces_the_stored_result(spark, tmp_path):
    root = str(tmp_path / "answers")
    assert current_result(spark, root) is None
    replace_result(spark.range(5), root)
    replace_result(spark.range(2), root)
    assert current_result(spark, root).count() == 2


@pytest.mark.parametrize("report, table", [(suite.suite_report, "numbers"), (grid.sweep_report, "sweep_grid")])
def test_reports_replace_their_answers(spark, odd_dir, tmp_path, report, table):
    source, filters = spark.read.parquet(f"{odd_dir}/{table}.parquet"), ("n_size < 50", "n_size < 10") if table == "sweep_grid" else ("n > 5", "n < 5")
    answers = []
    for i, test in enumerate(filters):
        source.where(test).write.parquet(str(tmp_path / str(i) / f"{table}.parquet"))
        answers.append(sorted(report(spark, str(tmp_path / str(i))).collect()))
    stored = current_result(spark, f"{spark.conf.get('spark.checkpoint.dir')}/keyfold/{report.__name__}")
    assert answers[0] != answers[1] and sorted(stored.collect()) == answers[1]
