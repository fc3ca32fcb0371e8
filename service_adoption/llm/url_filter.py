"""URL allow and block rules applied by one sorted sweep instead of a rule-by-URL comparison.

A rule is a host and a path prefix, and holds for the host and its subdomains. Written as
reversed host plus path (``org.example/es/``), all URLs that a rule covers lie in one interval that
starts at the rule's own key. A URL stands in the order once for each parent domain that a rule
could name. Intervals of prefixes are nested or apart, never overlapping, so a sweep that opens
and closes rules in key order holds the active ones as a stack whose top is the longest match.

The sweep is two window passes: a running count gives the stack's height at each URL, and the last
rule opened at that height is the top. A busy domain's URLs are dealt over ``salts`` sweeps, each
with all of the domain's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from service_adoption.llm.common import read_table

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OPENS, URL, CLOSES = 0, 1, 2


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as a table of host, path and verdict, from texts such as ``example.org/es/``."""
    rows = F.array(*[F.struct(F.lit(text.partition("/")[0]).alias("host"),
                              F.lit("/" + text.partition("/")[2]).alias("path"),
                              F.lit(verdict).alias("verdict")) for text, verdict in rules])
    return spark.range(1).select(F.inline(rows))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def longest_rules(urls: DataFrame, rules: DataFrame, salts: int = 64) -> DataFrame:
    """The longest matching rule of each different (host, path) that has one: rule and verdict.

    Longest counts the characters of host and path together; at a tie the longer host wins. Of
    two rules with the same host and path, ``block`` wins.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    domain = _reversed(F.split("host", r"\."))
    start = F.concat(domain, F.col("path")).cast("binary")
    rule = F.struct(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    edges = (rules.select(domain.alias("domain"), F.explode(F.array(
                 F.struct(start.alias("key"), F.lit(OPENS).alias("event"), F.lit(1).alias("step"), rule.alias("opened")),
                 # No UTF-8 text holds the byte FF, so this key follows every key with the prefix.
                 F.struct(F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(CLOSES).alias("event"),
                          F.lit(-1).alias("step"), F.lit(None).cast(rules.select(rule.alias("r")).schema["r"].dataType)
                          .alias("opened")))).alias("e"))
             .select("domain", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), "e.*",
                     F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path")))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1)))),
                          lambda n: _reversed(F.slice(labels, -n, n)))
    stops = (urls.select("host", "path").distinct()
             .select(F.explode(parents).alias("domain"),
                     F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int").alias("salt"), "host", "path")
             .select("domain", "salt", F.concat("domain", "path").cast("binary").alias("key"),
                     F.lit(URL).alias("event"), F.lit(0).alias("step"),
                     F.lit(None).cast(edges.schema["opened"].dataType).alias("opened"), "host", "path"))
    sweep = Window.partitionBy("domain", "salt").orderBy("key", "event").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("domain", "salt", "height").orderBy("key", "event").rowsBetween(Window.unboundedPreceding, 0)
    found = (edges.unionByName(stops)
             .withColumn("height", F.sum("step").over(sweep))
             .where((F.col("event") != CLOSES) & (F.col("height") > 0))
             .withColumn("top", F.last("opened", ignorenulls=True).over(level))
             .where(F.col("event") == URL))
    best = F.struct(F.length("top.rule"), F.col("top.host_length"), F.col("top.rule").alias("rule"),
                    F.col("top.verdict").alias("verdict"))
    return (found.groupBy("host", "path").agg(F.max(best).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", salts: int = 64) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    Pages that no rule covers have a null rule and the verdict ``default``. A null url, or one
    without ``://``, has an empty host and path. Reads only ``page_id`` and ``url``; repeated rows
    stay repeated; an empty table, of pages or of rules, is fine.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Written out, the rules found are a plain input of the join, and only such a join lets adaptive
    # execution split the pages of one very common URL over several tasks.
    found = longest_rules(rows, rules, salts).checkpoint()
    return (rows.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the crawl rules."""
    return judge_urls(read_table(spark, folder, "pages"), rule_table(spark, RULES))
