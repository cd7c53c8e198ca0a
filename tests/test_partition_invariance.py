"""The same rows spread over 1, 2, 4, 8 or 16 partitions give the same answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from keyfold.functions.text import hour_start
from keyfold.operators import aggregate as A
from keyfold.operators import folds
from keyfold.operators import frequency as Q
from keyfold.plans import pairs

ORDER = ["emitted_at", "pair_id"]


def _answers(df):
    positioned = folds.ordered_positions(df.where("v IS NOT NULL"), ["k"], ORDER)
    return {
        "reduce": rows_of_spark(A.reduce_by_key(df, ["k"], "v", ("count", "min", "max", "sum", "mean"))),
        "first": rows_of_spark(A.first_by_order(df, ["k"], ["pair_id", "txt"], ORDER)),
        "concat": rows_of_spark(A.concat_in_order(df, ["k"], "txt", ORDER, hour_start("emitted_at"))),
        "collisions": rows_of_spark(A.mark_collisions(df, ["k"], "txt")),
        "values": rows_of_spark(A.values_by_key(df, ["k"], "v")),
        "fold": rows_of_spark(folds.first_minus_rest(df, ["k"], "v", ORDER)),
        "sliced": rows_of_spark(folds.sliced_first_minus_rest(positioned, ["k"], "v", 13)),
        "tree": rows_of_spark(folds.tree_first_minus_rest(positioned, ["k"], "v", 4)),
        "digits": rows_of_spark(Q.digit_frequency(df, "v")),
        "letters": rows_of_spark(Q.spelled_letter_frequency(df, "v")),
        "chars": rows_of_spark(Q.char_frequency(df, "txt")),
    }


@pytest.fixture(scope="module")
def baseline(spark, odd_dir):
    return _answers(pairs.kv_pairs(spark, odd_dir).repartition(1))


@pytest.mark.parametrize("partitions", [2, 4, 8, 16])
def test_answers_do_not_depend_on_partitioning(spark, odd_dir, baseline, partitions):
    df = pairs.kv_pairs(spark, odd_dir).repartition(partitions, F.rand(partitions))
    assert _answers(df) == baseline
