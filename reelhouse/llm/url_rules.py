"""Allow and block rules for web addresses, matched by hashed host-suffix and path-prefix expressions.

Every address is expanded into expressions (each parent domain of its host with each folder
prefix of its path).  Expressions meet the rules in an equi-join on the first four bytes of
their SHA-256 digest; the full digest and the rule's whole path are compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import fold, with_row_key

#: Rules up to this many bytes (text and digests) are sent to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def host_of(url: Column) -> Column:
    """After the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    return F.coalesce(fold(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _depth(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _expressions(host: Column, path: Column, labels: Column, folders: Column) -> Column:
    """Host suffixes of up to `labels` labels, each with the path's first 0 to `folders` folders."""
    parts = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(parts), labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    steps = F.split(path, "/")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(_depth(path), folders)),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Find the rule that decides each address.

    `pages` has page_id and url; `rules` has action (allow or block), host and path.  A rule
    fits its host and all subdomains when the address's path starts with the rule's path.  The
    longest rule wins; of equally long ones the longer host, then block.  Returns one row for
    every row of `pages`: page_id, host, path, rule, verdict.  Addresses that no rule fits
    (null or without :// included) have a null rule and the default verdict.  Repeated rows
    are judged each; rules with nulls never fit.
    """
    rules = rules.select("action", "host", "path").dropna().distinct()
    bounds = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(_depth(F.col("path"))), F.lit(0)).alias("folders"),
        F.coalesce(F.sum(F.octet_length("host") + F.octet_length("path") + 128), F.lit(0)).alias("bytes"),
    ).first()
    keyed = rules.select(
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("action") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("action").alias("verdict"),
        ).alias("found"),
    ).withColumn("rule_prefix", F.substring("rule_digest", 1, 8))
    if bounds["bytes"] <= BROADCAST_BYTES:
        keyed = F.broadcast(keyed)

    parsed = with_row_key(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    expanded = parsed.select(
        "row", "page_id", "host", "path",
        F.explode(_expressions(F.col("host"), F.col("path"), F.lit(bounds["labels"]), F.lit(bounds["folders"]))).alias("expression"),
    ).withColumn("digest", F.sha2("expression", 256)).withColumn("prefix", F.substring("digest", 1, 8))
    fits = (
        (F.col("prefix") == F.col("rule_prefix"))
        & (F.col("digest") == F.col("rule_digest"))
        & F.col("path").startswith(F.col("rule_path"))
    )
    best = expanded.join(keyed, fits, "left").groupBy("row", "page_id", "host", "path").agg(F.max("found").alias("found"))
    return best.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
