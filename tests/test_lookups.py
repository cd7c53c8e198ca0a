"""Word lookups, value histories and range coverage against plain Python, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from keyfold.operators.order import consecutive_runs, value_periods
from keyfold.plans import ingest, words
from keyfold.sources.tables import KV_PAIRS, TEXT_LINES, WORDS

NOON = dt.datetime(2026, 3, 2, 12)


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _tables(spark, folder, listed, lines) -> str:
    spark.createDataFrame([(i, "inbox", w, NOON) for i, w in enumerate(listed)], WORDS).write.parquet(f"{folder}/words.parquet")
    spark.createDataFrame([(i, "a", i, t, NOON) for i, t in enumerate(lines)], TEXT_LINES).write.parquet(f"{folder}/text_lines.parquet")
    return str(folder)


def test_suggestions_are_the_best_words_one_edit_away(spark, tmp_path):
    rng = random.Random(5)
    listed = ["".join(rng.choices("abé🙂", k=rng.randint(1, 5))) for _ in range(150)] + [None, "", " ", " Ab ", "don't", "x" * 40]
    lines = ["".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(300)] + ["12 34 a1", None, "", "dont éa", "x" * 39, "x" * 5000, "bac bac"]
    found = words.text_typo_suggestions(spark, _tables(spark, tmp_path, listed, lines)).collect()
    known: dict[str, int] = {}
    for w in listed:
        w = unicodedata.normalize("NFC", w or "").strip().lower()
        if w:
            known[w] = known.get(w, 0) + 1
    tokens = [t for line in lines for t in unicodedata.normalize("NFC", line or "").lower().split()]
    want = {}
    for t in tokens:
        if t not in known and not t.isdecimal():
            near = min(((-n, w) for w, n in known.items() if _one_edit(t, w)), default=None)
            want[t] = (tokens.count(t), near and near[1], near and -near[0])
    assert {r.token: (r.freq, r.suggestion, r.n_on_lists) for r in found} == want and len(found) == len(want)


def test_completions_of_three_words(spark, tmp_path):
    folder = _tables(spark, tmp_path, ["ab", "AB ", "abc", "d", None], [])
    found = {(r.prefix, r["rank"], r.word, r.freq) for r in words.word_completions(spark, folder).collect()}
    assert found == {("a", 1, "ab", 2), ("a", 2, "abc", 1), ("ab", 1, "ab", 2), ("ab", 2, "abc", 1), ("abc", 1, "abc", 1), ("d", 1, "d", 1)}
    assert {r.prefix for r in words.word_completions(spark, folder, top=1).collect()} == {"a", "ab", "abc", "d"}


def test_lookups_without_words_or_lines(spark, tmp_path):
    folder = _tables(spark, tmp_path, [], ["some text"])
    assert words.word_completions(spark, folder).count() == 0
    assert {tuple(r) for r in words.text_typo_suggestions(spark, folder).collect()} == {("some", 1, None, None), ("text", 1, None, None)}


def test_runs_at_the_ends_of_the_integers(spark):
    low, high = -2**63, 2**63 - 1
    numbers = spark.createDataFrame([(n,) for n in (7, 3, 1, 2, 2, None, low, high, high - 1)], "n bigint")
    found = sorted((r.first_n, r.last_n, r.n_rows, r.n_missing) for r in consecutive_runs(numbers.repartition(4), "n").collect())
    assert found == [(low, low, 1, 1 - low - 1), (1, 3, 4, 3), (7, 7, 1, high - 1 - 7 - 1), (high - 1, high, 2, None)]
    assert consecutive_runs(numbers.limit(0), "n").count() == 0


def test_late_pairs_split_shorten_and_join_periods(spark, tmp_path):
    def at(minute):
        return NOON + dt.timedelta(minutes=minute)

    def merged(name, *batches):
        store = ingest.key_values_store(spark, str(tmp_path / name))
        for i, batch in enumerate(batches):
            rows = spark.createDataFrame([(p, k, v, None, at(m), at(m), "n1") for p, k, v, m in batch], KV_PAIRS)
            assert ingest.merge_key_values(store, rows, f"b{i}") and not ingest.merge_key_values(store, rows, f"b{i}")
        return {tuple(r) for r in value_periods(store.current(), "k", "v", "emitted_at").collect()}

    # one key repeats its value; the late pair splits that period, and a later one takes its place again
    first = [(1, "a", 5, 0), (2, "a", 5, 4), (3, None, 1, 0), (4, "b", None, 0)]
    assert merged("one", first) == {("a", 5, at(0), None), (None, 1, at(0), None)}
    split = {("a", 5, at(0), at(2)), ("a", 6, at(2), at(4)), ("a", 5, at(4), None), (None, 1, at(0), None)}
    assert merged("two", first, [(5, "a", 6, 2), (1, "a", 5, 0)]) == split
    assert merged("other_order", [(5, "a", 6, 2)], first) == split
    assert merged("three", first, [(5, "a", 6, 2)], [(6, "a", 5, 2)]) == {("a", 5, at(0), None), (None, 1, at(0), None)}


def test_history_is_stored_and_replaced(spark, odd_dir, tmp_path):
    out = str(tmp_path / "history")
    once, again = (ingest.key_value_history(spark, odd_dir, out).cache() for _ in range(2))
    assert once.count() == again.count() > 0 and once.exceptAll(again).isEmpty()
    periods = again.groupBy("k").agg(F.count("*").alias("n"), F.count("valid_to").alias("ended"))
    assert periods.where("ended <> n - 1").isEmpty()
