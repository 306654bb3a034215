"""Allow and block URLs by host and path rules.

Each URL is expanded into (host suffix, path folder) expressions, which meet the
rules in an equi-join on short hash prefixes. A match counts once the whole
digest agrees and the path starts with the rule's; the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import ascii_lower

PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
PREFIX_CHARS = 8


def url_host(url: Column) -> Column:
    """Lower-case host: what follows the first ``://``; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _digests(df: DataFrame, host: Column, folder: Column) -> DataFrame:
    digest = F.sha2(F.concat(host, F.lit("\n"), folder), 256)
    return df.withColumn("_digest", digest).withColumn("_prefix", F.substring("_digest", 1, PREFIX_CHARS))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Keep every column of ``pages`` and add ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    hosts below it where the URL's path starts with the rule's path. Of the rules
    that fit, the longest decides; of equally long or repeated ones, ``block`` goes
    before ``allow``. A URL that no rule fits gets ``default`` and a null rule; so
    does a null URL or one without ``://``. Columns of these names are replaced.

    URLs are expanded once however often they occur, and only as deep as the rules
    go, so long hosts and paths cost no more than the rules need.
    """
    folder = F.regexp_extract("path", r"^(?s:.*)/", 0)
    named = (rules.select(ascii_lower(F.col("host")).alias("host"), "path", "verdict").dropna().distinct()
             .withColumn("_folder", folder))
    depth = named.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.max(F.size(F.split("_folder", "/"))).alias("folders")).first()
    keyed = _digests(named, F.col("host"), F.col("_folder")).select(
        "_prefix", F.col("_digest").alias("_rule_digest"), F.col("path").alias("_rule_path"),
        F.struct(F.char_length(F.concat("host", "path")).alias("length"), F.col("verdict").alias("verdict"),
                 F.concat("host", "path").alias("rule")).alias("_rule"))

    parsed = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    places = parsed.where(F.col("host") != "").select("host", "path").distinct()
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth["labels"] or 1))),
                        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(depth["folders"] or 1)) - 1),
                          lambda n: F.when(n == 0, F.lit("")).otherwise(
                              F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))))
    expanded = (places.withColumn("_host", F.explode(hosts)).withColumn("_folder", F.explode(folders)))
    best = (_digests(expanded, F.col("_host"), F.col("_folder")).join(keyed, "_prefix")
            .where((F.col("_digest") == F.col("_rule_digest")) & F.col("path").startswith(F.col("_rule_path")))
            .groupBy("host", "path").agg(F.max("_rule").alias("_best")))
    return (parsed.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumn("rule", F.col("_best.rule"))
            .withColumn("verdict", F.coalesce(F.col("_best.verdict"), F.lit(default))).drop("_best"))
