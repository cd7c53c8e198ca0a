"""Reports over the `kv_pairs` feed that a team reads regularly: running totals, which
reducers are safe to use, rising keys, delivery by producer, and keys ranked by mentions.

Every emission counts once, however often it was delivered. No report gathers
a key, a day or a producer in one task.

The `*_SQL` constants state the same answers in DuckDB SQL over a view named
`kv_pairs`; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold import storage
from keyfold.functions.text import fold_word, split_white_space
from keyfold.functions.times import seconds_between
from keyfold.operators import aggregate as A
from keyfold.operators import folds
from keyfold.operators.commuting import REDUCERS, order_sensitivity
from keyfold.operators.order import require_checkpoint_dir, top_k_by_group
from keyfold.operators.ranking import link_rank
from keyfold.plans.pairs import ORDER, WS_CLASS_SQL, emissions, kv_pairs
from keyfold.sinks.results import read_result, write_result


def kv_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emission with the exact total of its key's values so far, in emission order."""
    df = emissions(kv_pairs(spark, data_dir).select("pair_id", "k", "emitted_at", "v"))
    return folds.running_totals(df, ["k"], "v", ORDER)


KV_RUNNING_TOTAL_SQL = """
SELECT pair_id, k, emitted_at, v,
       CAST(coalesce(sum(v) OVER (PARTITION BY k ORDER BY emitted_at, pair_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,0)) AS running_total
FROM (SELECT DISTINCT pair_id, k, emitted_at, v FROM kv_pairs)
"""


def reducer_order_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each of five reducers, how many keys have values and for how many the order of these matters.

    The sensitive keys of each reducer are written as a table (reducer, k, n_values) to `out_dir`.
    """
    df = emissions(kv_pairs(spark, data_dir).select("pair_id", "k", "v", "txt"))
    require_checkpoint_dir(df)
    verdicts = order_sensitivity(df, ["k"], "v", "txt").checkpoint()
    target = out_dir or storage.fresh_folder(spark, "reducer_order_audit")
    write_result(verdicts.where("sensitive").select("reducer", "k", "n_values"), target)
    reducers = spark.range(1).select(F.explode(F.array(*map(F.lit, REDUCERS))).alias("reducer"))
    counts = verdicts.groupBy("reducer").agg(F.count("*").alias("n_keys"))
    sensitive = read_result(spark, target).groupBy("reducer").agg(F.count("*").alias("n_sensitive"))
    return reducers.join(counts, "reducer", "left").join(sensitive, "reducer", "left").na.fill(0, ["n_keys", "n_sensitive"])


REDUCER_ORDER_AUDIT_SQL = """
WITH e AS (
  SELECT k, v, txt, CASE WHEN txt <> '' THEN left(txt, CAST(instr(substring(txt || txt, 2), txt) AS INTEGER)) END AS unit
  FROM (SELECT DISTINCT pair_id, k, v, txt FROM kv_pairs)
),
s AS (
  SELECT count(v) AS numbers, count(txt) AS texts, count(DISTINCT v) > 1 AS subtract,
         count(DISTINCT unit) > 1 AS concat, count(DISTINCT txt) > 1 AS first
  FROM e GROUP BY k
)
SELECT 'add' AS reducer, count(*) FILTER (WHERE numbers > 0) AS n_keys, 0 AS n_sensitive FROM s
UNION ALL SELECT 'subtract', count(*) FILTER (WHERE numbers > 0), count(*) FILTER (WHERE subtract) FROM s
UNION ALL SELECT 'concat', count(*) FILTER (WHERE texts > 0), count(*) FILTER (WHERE concat) FROM s
UNION ALL SELECT 'first', count(*) FILTER (WHERE texts > 0), count(*) FILTER (WHERE first) FROM s
UNION ALL SELECT 'constant', count(*) FILTER (WHERE texts > 0), 0 FROM s
"""


def folded_emissions(df: DataFrame, *keep: str) -> DataFrame:
    """Each emission once with `key_norm`, its folded key; those whose key folds to nothing are left out."""
    once = emissions(df.select("pair_id", "k", *keep))
    return once.select(fold_word("k").alias("key_norm"), *keep).where("key_norm <> ''")


def key_daily_risers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """For each day but the first, the folded keys whose emissions rose most against the calendar day before."""
    counts = (folded_emissions(kv_pairs(spark, data_dir), "emitted_at")
              .groupBy("key_norm", F.to_date("emitted_at").alias("day")).agg(F.count("*").alias("n")))
    # a day's count is also the next day's count before, so that missing days compare with 0
    both = F.array(F.struct("day", F.col("n").alias("n_pairs"), F.lit(0).cast("bigint").alias("n_before")),
                   F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("n_pairs"), F.col("n").alias("n_before")))
    compared = (counts.select("key_norm", F.inline(both)).groupBy("day", "key_norm")
                .agg(F.sum("n_pairs").alias("n_pairs"), F.sum("n_before").alias("n_before"))
                .withColumn("rise", F.col("n_pairs") - F.col("n_before")).where("rise > 0"))
    later = compared.where(F.col("day") > counts.agg(F.min("day")).scalar())
    best = top_k_by_group(later, ["day"], [F.col("rise").desc(), F.col("key_norm")], top)
    return best.select("day", "rank", "key_norm", "n_pairs", "n_before", "rise")


_FOLDED_KEY_SQL = f"""lower(replace(regexp_replace(nfc_normalize(k), '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g'),
                    'İ', 'i̇'))"""

KEY_DAILY_RISERS_SQL = f"""
WITH e AS (SELECT DISTINCT pair_id, {_FOLDED_KEY_SQL} AS key_norm, CAST(emitted_at AS DATE) AS day FROM kv_pairs),
c AS (SELECT key_norm, day, count(*) AS n FROM e WHERE key_norm <> '' GROUP BY ALL),
r AS (
  SELECT c.day, c.key_norm, c.n AS n_pairs, coalesce(b.n, 0) AS n_before, c.n - coalesce(b.n, 0) AS rise
  FROM c LEFT JOIN c b ON b.key_norm = c.key_norm AND b.day = c.day - 1
  WHERE c.day > (SELECT min(day) FROM c)
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, key_norm) AS INTEGER) AS rank,
       key_norm, n_pairs, n_before, rise
FROM r WHERE rise > 0 QUALIFY rank <= 20
"""


def producer_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each producer and each day that has pairs of anyone: pairs emitted, replays, late and unusable ones, and delays."""
    rows = kv_pairs(spark, data_dir)
    require_checkpoint_dir(rows)
    delivered = rows.select("pair_id", "producer", F.to_date("emitted_at").alias("day"), seconds_between("emitted_at", "arrived_at").alias("delay"),
                            (F.col("k").isNull() | (F.col("v").isNull() & F.col("txt").isNull())).alias("unusable"))
    # replays are identical, so all columns may be keys
    once = delivered.groupBy(*delivered.columns).agg(F.count("*").alias("copies"))
    keys = ["producer", "day"]
    counted = once.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"), F.sum(F.col("copies") - 1).alias("n_replays"),
        F.count_if(F.col("delay") > 7200).alias("n_late"), F.count_if("unusable").alias("n_unusable"),
        F.max("delay").cast("double").alias("max_delay_s")).checkpoint()  # a row for each producer and day
    middle = folds.medians(once.select(*keys, "delay", "pair_id"), keys, "delay", ["pair_id"], "median_delay_s")
    days = F.array_sort(F.collect_set("day"))
    grid = counted.select("producer").distinct().withColumn("day", F.explode(counted.agg(days).scalar()))
    counts = ["n_pairs", "n_replays", "n_late", "n_unusable"]
    return (grid.join(counted, keys, "left").join(middle, keys, "left").na.fill(0, counts)
            .select(*keys, *counts, "median_delay_s", "max_delay_s"))


PRODUCER_DELIVERY_REPORT_SQL = """
WITH rows AS (SELECT *, CAST(emitted_at AS DATE) AS day, epoch_us(arrived_at - emitted_at) / 1000000.0 AS delay FROM kv_pairs),
e AS (SELECT DISTINCT * FROM rows),
n AS (SELECT producer, day, count(*) AS n FROM rows GROUP BY ALL),
c AS (
  SELECT producer, day, count(*) AS n_pairs, count(*) FILTER (WHERE delay > 7200) AS n_late,
         count(*) FILTER (WHERE k IS NULL OR (v IS NULL AND txt IS NULL)) AS n_unusable,
         median(delay) AS median_delay_s, max(delay) AS max_delay_s
  FROM e GROUP BY ALL
)
SELECT p.producer, d.day, coalesce(n_pairs, 0) AS n_pairs, coalesce(n.n - n_pairs, 0) AS n_replays,
       coalesce(n_late, 0) AS n_late, coalesce(n_unusable, 0) AS n_unusable, median_delay_s, max_delay_s
FROM (SELECT DISTINCT producer FROM rows) p CROSS JOIN (SELECT DISTINCT day FROM rows) d
LEFT JOIN c ON c.producer = p.producer AND c.day = d.day LEFT JOIN n ON n.producer = p.producer AND n.day = d.day
"""


def day_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the totals of each day of emission stood at the end of each day on which more of its pairs arrived.

    A key counts from the first arrival on, so distinct keys add up; only one row for each pair of days is summed up in order."""
    once = emissions(kv_pairs(spark, data_dir).select("pair_id", "k", "v", "emitted_at", "arrived_at"))
    by_key = once.groupBy(F.to_date("emitted_at").alias("day"), "k", F.to_date("arrived_at").alias("as_of")).agg(
        F.count("*").alias("n"), A.exact_sum("v").alias("v"))
    arrived = by_key.groupBy("day", "as_of").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    seen = by_key.groupBy("day", "k").agg(F.min("as_of").alias("as_of")).groupBy("day", "as_of").agg(F.count("*").alias("new_keys"))
    whole = Window.partitionBy("day")
    so_far = whole.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return arrived.join(seen, ["day", "as_of"], "left").select(
        "day", "as_of", F.sum("n").over(so_far).alias("n_pairs"), F.coalesce(F.sum("new_keys").over(so_far), F.lit(0)).alias("n_keys"),
        F.coalesce(F.sum("v").over(so_far), F.lit(0)).cast(A.EXACT).alias("v_sum"),
        (F.sum("n").over(so_far) / F.sum("n").over(whole)).alias("share"))


DAY_TOTAL_REVISIONS_SQL = """
WITH e AS (SELECT DISTINCT pair_id, k, v, CAST(emitted_at AS DATE) AS day, CAST(arrived_at AS DATE) AS as_of FROM kv_pairs),
d AS (SELECT DISTINCT day, as_of FROM e),
n AS (SELECT day, count(*) AS n FROM e GROUP BY day)
SELECT d.day, d.as_of, count(*) AS n_pairs, count(DISTINCT e.k) + CAST(bool_or(e.k IS NULL) AS INTEGER) AS n_keys,
       CAST(coalesce(sum(e.v), 0) AS DECIMAL(38,0)) AS v_sum, count(*) / any_value(n.n) AS share
FROM d JOIN e ON e.day = d.day AND e.as_of <= d.as_of JOIN n ON n.day = d.day GROUP BY d.day, d.as_of
"""


def key_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the folded keys that first appear on a day, how many are in use on each later day that has pairs."""
    df = kv_pairs(spark, data_dir)
    require_checkpoint_dir(df)
    # a key has one entry for each of its days at most
    days = folded_emissions(df, "emitted_at").groupBy("key_norm").agg(F.collect_set(F.to_date("emitted_at")).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day")).groupBy("first_day", "day").agg(
        F.count("*").alias("n_active")).checkpoint()  # a row for each pair of days
    first = active.where("day = first_day").select("first_day", F.col("n_active").alias("n_keys"))
    grid = first.withColumn("day", F.explode(active.agg(F.array_sort(F.collect_set("day"))).scalar())).where("day >= first_day")
    return grid.join(active, ["first_day", "day"], "left").na.fill(0, ["n_active"]).select(
        "first_day", "day", "n_keys", "n_active", (F.col("n_active") / F.col("n_keys")).alias("share"))


KEY_RETENTION_SQL = f"""
WITH e AS (SELECT DISTINCT {_FOLDED_KEY_SQL} AS key_norm, CAST(emitted_at AS DATE) AS day FROM kv_pairs),
u AS (SELECT * FROM e WHERE key_norm <> ''),
f AS (SELECT key_norm, min(day) AS first_day FROM u GROUP BY key_norm),
n AS (SELECT first_day, count(*) AS n_keys FROM f GROUP BY first_day),
a AS (SELECT first_day, day, count(*) AS n_active FROM f JOIN u USING (key_norm) GROUP BY ALL)
SELECT n.first_day, d.day, n_keys, coalesce(n_active, 0) AS n_active, coalesce(n_active, 0) / n_keys AS share
FROM n JOIN (SELECT DISTINCT day FROM u) d ON d.day >= n.first_day LEFT JOIN a ON a.first_day = n.first_day AND a.day = d.day
"""


def key_mentions(df: DataFrame) -> DataFrame:
    """Distinct (source, target): a folded key, and a folded piece of a text emitted under it."""
    pieces = df.where("txt is not null").select(fold_word("k").alias("source"), F.explode(F.array_distinct(split_white_space("txt"))).alias("piece"))
    return pieces.select("source", fold_word("piece").alias("target")).where("source <> ''").distinct()


def key_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the folded keys by how much the texts of other keys, and of highly ranked ones above all, mention them."""
    df = kv_pairs(spark, data_dir)
    keys = df.select(fold_word("k").alias("node")).where("node <> ''")
    return link_rank(keys, key_mentions(df)).select(F.col("node").alias("key_norm"), "n_in", "n_out", "rank")
