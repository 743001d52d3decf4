"""Judging URLs by allow and block rules on hosts and paths.

A URL is expanded into its host suffixes and path prefixes, only in the shapes
that rules have. The expansions meet the rules in an equi-join on a short hash
prefix; the full digest then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that the join uses.
HASH_PREFIX = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` (from its first slash) and ``verdict``. A
    rule fits its host and all subdomains when the URL's path starts with the
    rule's. The longest fitting rule wins, of equal ones the longer host, then
    ``block``. Without one, ``rule`` is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. Repeated rows
    are kept, an empty table gives no row, and existing columns with the four
    names are replaced. Each distinct host and path is matched once, so a
    common one costs no more than a rare one.
    """
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    rules = rules.select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict"))
    labels = F.size(F.split("rule_host", r"\."))
    shapes = rules.select(labels, F.length("rule_path")).distinct().collect()
    digest = F.sha2(F.concat("rule_host", "rule_path"), 256)
    rules = rules.withColumns({"digest": digest, "short": F.substring(digest, 1, HASH_PREFIX)})

    own = F.split("host", r"\.", -1)
    expansions = [F.when((F.size(own) >= n) & (F.length("path") >= m),
                         F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m))) for n, m in shapes]
    sites = pages.select("host", "path").distinct().withColumn(
        "expansion", F.explode(F.filter(F.array(*expansions) if expansions else F.array(F.lit(None).cast("string")),
                                        lambda x: x.isNotNull())))
    sites = sites.withColumn("full", F.sha2("expansion", 256)).withColumn("short", F.substring("full", 1, HASH_PREFIX))
    best = F.max(F.struct(F.length("expansion").alias("n"), F.length("rule_host").alias("h"), (F.col("verdict") == "block").alias("b"),
                          F.col("expansion").alias("rule"), "verdict")).alias("best")
    matched = (sites.join(rules, "short").filter("full = digest").groupBy("host", "path").agg(best)
               .select("host", "path", "best.rule", "best.verdict"))
    return pages.join(matched, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
