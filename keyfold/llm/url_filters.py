"""Allow and block rules for URLs, found by their rarest token.

A rule is a regular expression with the literal tokens that any match must
contain. Rules are stored under the token that fewest URLs have. The tokens of a URL fetch
the rules stored under them, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKENS = "[^0-9A-Za-z]+"


class Rule(NamedTuple):
    name: str
    pattern: str          # is searched in host and path, or in the whole URL
    tokens: list[str]     # letters and digits between other characters; [] if none is certain
    verdict: str          # allow or block
    whole_url: bool = False


def host_rule(rule: str, verdict: str) -> Rule:
    """A rule like `example.org/en/`: the host with its subdomains, and what the path starts with."""
    found = [t for t in re.split(_TOKENS, rule) if t]
    whole = found if not rule[-1:].isalnum() else found[:-1]
    return Rule(rule, f"^([^/]*\\.)?{re.escape(rule)}", whole, verdict)


#: What a URL that no host rule fits is judged by: pages that hold no text of their own.
PAGE_RULES = [
    Rule("session id", "(?i)[?&;]phpsessid=", [], "block", True),
    Rule("scripts", "/cgi-bin/", ["cgi", "bin"], "block", True),
    Rule("login", "/wp-login\\.php", ["wp", "login", "php"], "block", True),
    Rule("administration", "/wp-admin/", ["wp", "admin"], "block", True),
    Rule("cart", "/cart/", ["cart"], "block", True),
    Rule("checkout", "/checkout/", ["checkout"], "block", True),
    Rule("advertising", "^[a-z]+://([^/]*\\.)?adserver\\.", ["adserver"], "block", True),
]


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z folded; '' without one."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    return F.translate(F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host on to the next ? or #; '' without one."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The rules as a table with the columns of Rule."""
    rows = F.array(*[F.struct(F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern"),
                              F.array(*map(F.lit, r.tokens)).cast("array<string>").alias("tokens"),
                              F.lit(r.verdict).alias("verdict"), F.lit(r.whole_url).alias("whole_url")) for r in rules])
    return spark.range(1).select(F.explode(rows).alias("r")).select("r.*")


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to each row.

    The longest host rule that fits decides and is named. Else a URL is blocked if a rule for whole URLs says so,
    and allowed otherwise, NULL included. New columns replace others of their names. Each different URL is judged once.
    """
    url = F.col("_url")
    urls = pages.select(F.col(url_column).alias("_url")).where("_url is not null").distinct().select(
        "_url", F.concat(host_of(url), path_of(url)).alias("_place"))
    # a rule without a certain token is stored under '', which every URL has
    tokens = urls.withColumn("_token", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.split("_url", _TOKENS), F.split("_place", _TOKENS)))))
    wanted = rules.withColumn("_token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    often = tokens.join(wanted.select("_token").distinct(), "_token", "left_semi").groupBy("_token").count()
    stored_under = wanted.join(often, "_token", "left").groupBy("name", "pattern", "verdict", "whole_url").agg(
        F.min_by("_token", F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_token"))
    text = F.when(F.col("whole_url"), url).otherwise(F.col("_place"))
    fitting = tokens.join(stored_under, "_token").where(F.regexp_like(text, F.col("pattern")))
    found = fitting.groupBy("_url").agg(
        F.max(F.when(~F.col("whole_url"), F.struct(F.length("name"), "name", "verdict"))).alias("_rule"),
        F.max(F.col("whole_url") & (F.col("verdict") == "block")).alias("_blocked"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(found, F.col(url_column) == F.col("_url"), "left").select(
        *kept, host_of(F.coalesce(F.col(url_column), F.lit(""))).alias("host"), path_of(F.coalesce(F.col(url_column), F.lit(""))).alias("path"),
        F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("_blocked"), "block"), F.lit("allow")).alias("verdict"))
