"""Allow and block rules for web addresses, looked up by hash.

A rule names a host and a path.  It fits that host and all its subdomains, for paths that
start with the rule's.  Each address is expanded into the host suffixes and
path prefixes that a rule could name.  Short hash prefixes of these expressions join with
those of the rules, full digests confirm the match, and the longest rule decides.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stage

# Hexadecimal digits of the digest that serve as the join key.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for every address.

    `rules` has host, path and verdict; paths start and end with ``/``.  Returns one row
    per row of `pages`: page_id, host, path, rule (host and path of the longest rule that
    fits, the longer host first among equals, else null) and verdict (the rule's, else
    `default`).  Null addresses and those without ``://`` have an empty host and path.
    """
    depth = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("steps")
    ).first()
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = stage(
        rules.select(
            F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"),
            F.length("host").alias("host_length"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("rule_digest"),
        ).withColumn("key", F.substring("rule_digest", 1, PREFIX_DIGITS)),
        "url-rules",
    )
    addresses = parts.select("host", "path").distinct()
    # No rule is deeper than `depth`, so deeper expressions cannot match.
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth["labels"] or 1))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    paths = F.when(F.size(steps) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(depth["steps"] or 1))),
        lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")),
    ))
    expressions = (
        addresses.withColumn("h", F.explode(hosts))
        .withColumn("p", F.explode(paths))
        .select("host", "path", F.sha2(F.concat_ws("\n", "h", "p"), 256).alias("digest"))
        .withColumn("key", F.substring("digest", 1, PREFIX_DIGITS))
    )
    best = F.max(F.struct(F.length("rule").alias("n"), "host_length", "rule", "rule_verdict")).alias("best")
    decided = (
        expressions.join(known, "key").where("digest = rule_digest").groupBy("host", "path").agg(best)
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
