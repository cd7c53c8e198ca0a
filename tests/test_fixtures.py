"""Small hand-built inputs with known answers: the four words, integer ranges,
spelled numbers, subtraction over slices, repeated keys and empty inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyfold.functions.numbers import spell
from keyfold.functions.text import first_char, hour_start, last_char, word_tokens
from keyfold.operators import aggregate as A
from keyfold.operators import folds
from keyfold.operators import frequency as Q
from keyfold.operators.pairs import distinct_pairs, empty_pairs, flat_map_pairs, key_by, map_values, rekey
from keyfold.plans.grid import range_answers, sweep_answers
from keyfold.plans.suite import suite_answers
from keyfold.sources import ranges
from keyfold.sources.ranges import grid_ranges

WORDS = ["cat", "dog", "cow", "zebra"]


@pytest.fixture()
def keyed(spark):
    df = spark.createDataFrame([(w, i) for i, w in enumerate(WORDS)], "word string, pos bigint")
    return key_by(df, first_char("word"), F.col("word"), keep=["pos"])


def test_map_to_nothing_gives_no_rows(keyed):
    out = flat_map_pairs(keyed, empty_pairs("string", "string"))
    assert out.count() == 0
    assert out.columns == ["key", "value"]


def test_map_to_length_then_sum(keyed):
    mapped = flat_map_pairs(keyed, lambda k, v: F.array(F.struct(k.alias("key"), F.length(v).alias("value"))))
    assert mapped.agg(F.sum("value")).first()[0] == 14


def test_rekey_by_parity_then_distinct(keyed):
    pairs = rekey(keyed, F.length("value") % 2, F.lit(None).cast("string"))
    assert [tuple(r) for r in distinct_pairs(pairs, ["key", "value"]).collect()] == [(1, None)]


def test_constant_key_and_last_character_sorted(keyed):
    rows = keyed.select(F.lit(1).alias("k"), last_char("value").alias("v")).orderBy("k", "v").collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (1, "g"), (1, "t"), (1, "w")]


def test_concatenate_in_order(keyed):
    out = A.concat_in_order(keyed, ["key"], "value", ["pos"], F.lit(0))
    assert {r.key: r.joined for r in out.collect()} == {"c": "catcow", "d": "dog", "z": "zebra"}


def test_sum_of_lengths_by_key(keyed):
    out = A.reduce_by_key(map_values(keyed, F.length), ["key"], "value", ("sum",))
    assert {r.key: r.value_sum for r in out.collect()} == {"c": 6, "d": 3, "z": 5}


def test_constant_reducer_marks_collisions(keyed):
    out = A.mark_collisions(keyed, ["key"], "value")
    assert {r.key: r.value for r in out.collect()} == {"c": "hello", "d": "dog", "z": "zebra"}


# zero-based and one-based ranges: (N, digit extremes, letter extremes); ties to the smaller token
ZERO_BASED = [
    (1, ("0", 1, "0", 1), ("e", 1, "e", 1)),
    (10, ("0", 1, "0", 1), ("e", 9, "g", 1)),
    (100, ("1", 20, "0", 10), ("e", 147, "z", 1)),
    (1000, ("1", 300, "0", 190), ("e", 3161, "z", 1)),
    (100_000, ("1", 50000, "0", 38890), ("n", 494100, "z", 1)),
    (1_000_000, ("1", 600000, "0", 488890), ("n", 7141000, "z", 1)),
]
ONE_BASED = [
    (1, ("1", 1, "1", 1), ("e", 1, "e", 1)),
    (10, ("1", 2, "0", 1), ("e", 9, "g", 1)),
    (100, ("1", 21, "0", 11), ("e", 148, "d", 2)),
    (1000, ("1", 301, "0", 192), ("e", 3161, "l", 20)),
    (1_000_000, ("1", 600001, "0", 488895), ("n", 7141002, "m", 1)),
]


def _extremes(df):
    digits = Q.frequency_extremes(Q.digit_frequency(df, "n"), "digit", "freq").first()
    letters = Q.frequency_extremes(Q.spelled_letter_frequency(df, "n"), "letter", "freq").first()
    return tuple(digits), tuple(letters)


@pytest.mark.parametrize("n, digits, letters", ZERO_BASED)
def test_zero_based_range_extremes(spark, n, digits, letters):
    assert _extremes(ranges.range_zero_based(spark, n, 4)) == (digits, letters)


@pytest.mark.parametrize("n, digits, letters", ONE_BASED)
def test_one_based_range_extremes(spark, n, digits, letters):
    assert _extremes(ranges.range_one_based(spark, n, 4)) == (digits, letters)


SPELLED = {
    0: "zero", 71: "seventy one", 513: "five hundred and thirteen", 801: "eight hundred and one",
    999: "nine hundred and ninety nine", 1001: "one thousand one",
    500501: "five hundred thousand five hundred and one",
    555555: "five hundred and fifty five thousand five hundred and fifty five",
    1000000: "one million", 10000000: "ten million", 100: "one hundred",
    100000: "one hundred thousand", 1000001: "one million one",
    999999999: "nine hundred and ninety nine million nine hundred and ninety nine thousand "
               "nine hundred and ninety nine",
}


def test_spelling_examples(spark):
    df = spark.createDataFrame([(n,) for n in SPELLED], "n bigint")
    got = {r.n: r.w for r in df.select("n", spell("n").alias("w")).collect()}
    assert got == SPELLED


def test_spelling_outside_the_domain_is_null(spark):
    df = spark.createDataFrame([(None,), (-1,), (1_000_000_000,), (-(2**63),), (2**63 - 1,)], "n bigint")
    assert [r.w for r in df.select(spell("n").alias("w")).collect()] == [None] * 5


@pytest.mark.parametrize("slices, expected", [(1, -499500), (2, 249000), (8, 477000), (13, 481812)])
def test_subtraction_over_slices(spark, slices, expected):
    df = spark.range(1000).select(F.lit(0).alias("key"), F.col("id").alias("pos"), F.col("id").alias("value"))
    positioned = folds.ordered_positions(df, ["key"], ["pos"])
    assert folds.sliced_first_minus_rest(positioned, ["key"], "value", slices).first().result == expected


def test_grid_runs_reproduce_the_sliced_answers(spark):
    grid = spark.createDataFrame([(1, 1000, 2, 0), (2, 1000, 8, 0), (3, 1000, 13, 0), (4, 1, 16, 1)],
                                 "run_id bigint, n_size bigint, slices int, base int")
    answers = {(r.run_id, r.name, r.metric): r.value for r in sweep_answers(grid_ranges(grid)).collect()}
    assert answers[(1, "fold", "value")] == "249000"
    assert answers[(2, "fold", "value")] == "477000"
    assert answers[(3, "fold", "value")] == "481812"
    assert answers[(4, "fold", "value")] == "1"
    assert answers[(1, "mean", "value")] == "499.500000"
    assert answers[(1, "count", "value")] == "1000"
    assert answers[(1, "empty", "rows")] == "0"
    assert (answers[(1, "letters", "most")], answers[(1, "letters", "least_freq")]) == ("e", "1")


def test_one_run_over_ten_million_integers(spark):
    answers = {(r.name, r.metric): r.value for r in range_answers(spark, 10_000_000, 8).collect()}
    assert [answers["digits", m] for m in ("most", "most_freq", "least", "least_freq")] == ["1", "7000000", "0", "5888890"]
    assert [answers["letters", m] for m in ("most", "most_freq", "least", "least_freq")] == ["n", "84410000", "z", "1"]


@pytest.mark.parametrize("n", [1, 2, 5, 16, 17, 40])
def test_sensitivity_equals_one_fold_per_slice_count(spark, n):
    df = spark.range(n).select(F.lit(0).alias("key"), F.col("id").alias("pos"), (F.col("id") * 7 % 11 - 4).alias("value"))
    positioned = folds.ordered_positions(df, ["key"], ["pos"])
    counts = (1, 2, 3, 4, 8, 16)
    results = {folds.sliced_first_minus_rest(positioned, ["key"], "value", p).first().result for p in counts}
    assert folds.slice_sensitivity(positioned, ["key"], "value", counts).first().n_results == len(results)


def test_sensitivity_flags_subtraction_but_not_addition(spark):
    df = spark.range(1000).select(F.lit(0).alias("key"), F.col("id").alias("pos"), F.col("id").alias("value"))
    positioned = folds.ordered_positions(df, ["key"], ["pos"])
    assert folds.slice_sensitivity(positioned, ["key"], "value").first().sensitive
    total = positioned.groupBy("key").agg(F.sum("value").alias("s")).first().s
    assert total == 499500


@pytest.fixture()
def repeated(spark):
    rows = [(0, "A", 0), (0, "B", 1), (0, "C", 2), (1, "D", 3), (1, "D", 4), (1, "D", 5)]
    return spark.createDataFrame(rows, "key bigint, value string, pos bigint")


def test_first_by_key_in_order(repeated):
    out = A.first_by_order(repeated, ["key"], ["value"], ["pos"])
    assert {r.key: r.value for r in out.collect()} == {0: "A", 1: "D"}


def test_distinct_pairs_of_repeated_keys(repeated):
    out = distinct_pairs(repeated, ["key", "value"])
    assert sorted(tuple(r) for r in out.collect()) == [(0, "A"), (0, "B"), (0, "C"), (1, "D")]


def test_marker_even_for_equal_values(repeated):
    out = A.mark_collisions(repeated, ["key"], "value")
    assert {r.key: r.value for r in out.collect()} == {0: "hello", 1: "hello"}


def test_one_row_folds_to_itself(spark):
    df = spark.createDataFrame([(0, 7, 0)], "key bigint, value bigint, pos bigint").repartition(16)
    assert folds.first_minus_rest(df, ["key"], "value", ["pos"]).first().result == 7
    positioned = folds.ordered_positions(df, ["key"], ["pos"])
    assert folds.sliced_first_minus_rest(positioned, ["key"], "value", 16).first().result == 7


def test_empty_numbers(spark):
    df = spark.createDataFrame([], "num_id bigint, n bigint")
    answers = {(r.name, r.metric): r.value for r in suite_answers(df).collect()}
    assert answers[("count", "value")] == "0"
    assert answers[("mean", "value")] is None
    assert answers[("digits", "most")] is None
    assert answers[("letters", "most")] is None
    assert answers[("empty", "rows")] == "0"
    assert answers[("fold", "value")] is None


def test_digits_ignore_the_minus_sign(spark):
    df = spark.createDataFrame([(-11,), (None,)], "n bigint")
    assert [tuple(r) for r in Q.digit_frequency(df, "n").collect()] == [("1", 2)]


def test_smallest_bigint_has_nineteen_digits(spark):
    df = spark.createDataFrame([(-(2**63),)], "n bigint")
    freq = {r.digit: r.freq for r in Q.digit_frequency(df, "n").collect()}
    assert sum(freq.values()) == 19 and freq["8"] == 3


def test_characters_of_blank_text(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "t string")
    assert Q.char_frequency(df, "t").count() == 0


def test_map_values_keeps_the_key(keyed):
    out = map_values(keyed, F.length)
    assert sorted((r.key, r.value) for r in out.collect()) == [("c", 3), ("c", 3), ("d", 3), ("z", 5)]


@pytest.mark.parametrize("salt", [0, 4])
def test_column_reducer_equals_builtin(spark, salt):
    # made-up keyed integers, with one key holding most rows
    rows = [(k % 3 if k % 5 else 0, k * 7 - 300) for k in range(400)] + [(9, None)]
    df = spark.createDataFrame(rows, "key int, value bigint")
    got = {r.key: r.result for r in A.reduce_with(df, ["key"], "value", lambda a, b: F.greatest(a, b),
                                                   salt_buckets=salt).collect()}
    want = {r.key: r.m for r in df.where("value IS NOT NULL").groupBy("key").agg(F.max("value").alias("m")).collect()}
    assert got == want


def test_hours_ignore_the_session_time_zone(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/Los_Angeles")
    try:
        # wall-clock times around a daylight-saving switch in that zone
        df = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-11-01 01:30:00",)], "s string")
        hours = [str(r.h) for r in df.select(hour_start(F.col("s").cast("timestamp_ntz")).alias("h")).collect()]
    finally:
        spark.conf.set(key, before)
    assert hours == ["2026-03-08 02:00:00", "2026-11-01 01:00:00"]


@pytest.mark.parametrize("text, tokens", [
    ("\u039f\u0394\u039f\u03a3", ["\u03bf\u03b4\u03bf\u03c2"]),  # a final sigma
    ("\u0130X", ["i\u0307x"]),  # a dotted capital I
    ("Cafe\u0301", ["caf\u00e9"]),  # a decomposed accent
    ("one\u00a0TWO", ["one", "two"]),  # a no-break space
    ("one\u200btwo", ["one", "two"]),  # a zero-width space
    ("it's 3.5", ["it", "s", "3", "5"]), ("", []), (None, [])], ids=ascii)
def test_tokens_of_unusual_characters(spark, text, tokens):
    assert spark.createDataFrame([(text,)], "t string").select(word_tokens("t")).first()[0] == tokens
