"""A decision list for text quality, learned from labelled statistics.

Each document is described by a few statistics of its whole text. Sequential
covering learns ordered rules for bad text: a rule grows by the threshold
condition with the best information gain, is pruned on rows it has not seen, and
the rows it covers leave the table before the next rule is learned. The list is one
ordered Spark expression. Everything runs on DataFrame functions; the
driver only sees counts for each statistic and threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import SPACES, stored, without

#: Condition: statistic, whether values above the threshold fit (else up to it), threshold.
Condition = tuple[str, bool, float]
Rule = list[Condition]

WINDOW = 8
CUTS = 24
MOST_RULES, MOST_CONDITIONS = 8, 4
#: Share of bad rows that a rule must reach on unseen rows.
PRECISION = 0.95

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"), "mark_share": ("n_marks", "word_chars"),
    "different_share": ("n_different", "n_words"),
}


def _without_characters(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def describe(docs: DataFrame, text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """The columns `keep` and the statistics of every whole text; NULL text is empty."""
    text = F.coalesce(F.col("_text"), F.lit(""))
    spaces = "[\\x20\\x09-\\x0D]+"
    trimmed = F.btrim(text, F.lit(SPACES))
    solid = _without_characters(text, SPACES)
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    words = docs.select(*keep, F.col(text_column).cast("string").alias("_text")).select(
        *keep, F.length(solid).cast("long").alias("word_chars"),
        *[(F.length(text) - F.length(_without_characters(text, c))).cast("long").alias(n)
          for n, c in (("n_symbols", SYMBOLS), ("n_upper", UPPER), ("n_marks", "!?"))],
        lines.alias("_lines"),
        F.when(trimmed == "", F.expr("cast(array() as array<bigint>)")).otherwise(
            F.transform(F.split(trimmed, spaces), lambda w: F.xxhash64(w))).alias("_words"))
    n = F.size("_words")
    windows = words.withColumn("_windows", F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))))
    # windows with their places, sorted so that equal ones are neighbours; only for texts that have some
    repeated = windows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    places = repeated.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        "_sorted", F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.expr("cast(array() as array<int>)")))))))
    covered = F.aggregate(F.zip_with("_places", F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(1))),
                                     lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
                          F.lit(0), lambda total, x: total + x)
    counted = places.select(
        *keep, n.cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"), "n_upper", "n_marks", F.size(F.array_distinct("_words")).alias("n_different"))
    return counted.select(*keep, *COUNTS, *[F.coalesce(F.try_divide(a, b), F.lit(0.0)).alias(n) for n, (a, b) in RATIOS.items()])


def fits(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c) > F.lit(t) if above else F.col(c) <= F.lit(t) for c, above, t in rule])


def verdict(rules: Sequence[Rule]) -> Column:
    """The decision list: false for text that the first fitting rule calls bad, true if none fits."""
    chain = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        chain = chain.when(fits(rule), F.lit(False))
    return chain.otherwise(F.lit(True))


def _cuts(rows: DataFrame, names: Sequence[str]) -> dict[str, list[float]]:
    """Thresholds for each statistic: quantiles of good and of bad rows."""
    shares = F.array(*[F.lit(i / CUTS) for i in range(CUTS + 1)])
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, shares, 1000).alias(n) for n in names]).collect()
    return {n: sorted({float(x) for r in found for x in r[n] or []}) for n in names}


def _interval(name: str, thresholds: list[float]) -> Column:
    """How many thresholds lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < F.col(name)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    rule: Rule = []
    while len(rule) < MOST_CONDITIONS:
        here = rows.where(fits(rule)) if rule else rows
        # rows for each statistic and interval between thresholds
        place = F.array(*[F.struct(F.lit(n).alias("name"), _interval(n, c).alias("at")) for n, c in cuts.items()])
        counts = here.select("bad", F.explode(place).alias("p")).groupBy("p.name", "p.at").agg(
            F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("all")).collect()
        first = [r for r in counts if r["name"] == next(iter(cuts))]
        bad, every = sum(r["bad"] for r in first), sum(r["all"] for r in first)
        if not bad or bad == every:
            break
        best, gain = None, 0.0
        for name, thresholds in cuts.items():
            own = [r for r in counts if r["name"] == name]
            for i, threshold in enumerate(thresholds):
                for above in (True, False):
                    side = [r for r in own if (r["at"] > i) == above]
                    b, n = sum(r["bad"] for r in side), sum(r["all"] for r in side)
                    worth = b * (math.log2(b / n) - math.log2(bad / every)) if b else 0.0
                    if worth > gain + 1e-9:
                        best, gain = (name, above, threshold), worth
        if best is None:
            break
        rule.append(best)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """Drop last conditions while that is no worse on unseen rows; the precision there."""
    sums = [f(F.when(fits(rule[:i]), x)) for i in range(1, len(rule) + 1)
            for f, x in ((F.sum, F.col("bad").cast("long")), (F.count, F.lit(1)))]
    found = rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
    worth = [((found[2 * i] or 0), found[2 * i + 1]) for i in range(len(rule))]
    best = max(range(len(rule)), key=lambda i: ((2 * worth[i][0] - worth[i][1]) / worth[i][1] if worth[i][1] else -1, -i))
    return rule[:best + 1], worth[best][0] / worth[best][1] if worth[best][1] else 0.0


def learn(described: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> list[Rule]:
    """Ordered rules for bad text, from all labelled rows; label 0 is bad.

    NULL ids and labels are left out. Without bad rows there are no rules.
    """
    names = [*RATIOS, "n_words"]
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        id_column, (F.col(label_column) == 0).alias("bad"))
    rows = stored(described.select(id_column, *names).join(known, id_column).select(
        *names, "bad", (F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).alias("unseen")), "labelled_statistics")
    cuts, rules = _cuts(rows, names), []
    while len(rules) < MOST_RULES:
        left = rows.where(verdict(rules)) if rules else rows
        rule = _grow(left.where("not unseen"), cuts) if cuts["n_words"] else []
        if not rule:
            break
        rule, precision = _prune(left.where("unseen"), rule)
        if precision < PRECISION:
            break
        rules.append(rule)
    return rules


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics of every document, base_failed and kept.

    base_failed: fewer than 20 words, or more than 30 % of the words in runs of eight that the text
    repeats. Other texts are judged by rules learned from `labels`.
    """
    described = stored(describe(without(docs, {"_text", *COUNTS, *RATIOS} - {id_column, text_column}), text_column, [id_column]),
                       "text_statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return described.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(learn(described, labels, id_column)))
