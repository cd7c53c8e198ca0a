"""Which reducers depend on the order their values meet in, found without trying orders.

A reducer folds a key's values from the left. Whether two orders can give
different results follows from a few properties of the values:

* subtraction gives the first value minus the rest, so it matters which value is
  first unless all are equal; the same holds for a reducer that keeps the first;
* joined texts are the same in every order exactly if any two of them commute,
  and two texts commute exactly if both repeat one shortest text ("abab" and
  "ab", say). Empty texts commute with all others;
* sums and constants never depend on the order.

Each property is a comparison of a least and a greatest value, so it takes one
aggregate that combines map-side, whatever a key's share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDUCERS = ("add", "subtract", "concat", "first", "constant")


def shortest_repeated(c: Column) -> Column:
    """The shortest text that gives `c` when repeated; `c` itself if it repeats none, NULL for the empty text.

    It is as long as the distance from the start of a doubled text to the next place where the text occurs in it.
    """
    distance = F.call_function("locate", c, F.concat(c, c), F.lit(2)) - 1
    return F.when(c != "", F.substring(c, F.lit(1), distance))


def order_sensitivity(df: DataFrame, keys: Sequence[str], number: str, text: str) -> DataFrame:
    """For each key and reducer: n_values, its non-NULL values, and sensitive, whether two orders of them differ.

    'add' and 'subtract' reduce the numbers; 'concat', 'first' and 'constant' the texts. A key has a
    row for each reducer that it has values for. NULL keys are one group.
    """
    unit = shortest_repeated(F.col(text))
    differ = {"subtract": F.min(number) != F.max(number), "concat": F.min(unit) != F.max(unit), "first": F.min(text) != F.max(text)}
    found = df.groupBy(*keys).agg(F.count(number).alias("_numbers"), F.count(text).alias("_texts"),
                                  *[F.coalesce(test, F.lit(False)).alias(name) for name, test in differ.items()])
    verdicts = F.array(*[F.struct(F.lit(name).alias("reducer"),
                                  F.col("_numbers" if name in ("add", "subtract") else "_texts").alias("n_values"),
                                  (F.col(name) if name in differ else F.lit(False)).alias("sensitive")) for name in REDUCERS])
    return found.select(*keys, F.inline(verdicts)).where("n_values > 0")
