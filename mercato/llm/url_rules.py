"""Allow and block rules for urls, by host and path prefix.

A rule's host with its labels reversed (``com.example.``) is a prefix of the
reversed host of every url it fits, so each rule covers one interval of sorted
keys, and intervals nest or lie apart.  Rules and urls are sorted together and
swept once; the sweep keeps, per number of labels, the last rule host it
passed, which is the stack of rules that may be active at a url.  Urls are
dealt out by a hash and every part gets all rules, so no host can fill a task.
Built-in Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host with its port, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", parts: int | None = None) -> DataFrame:
    """Add columns host, path, rule and verdict (replacing any of these names).

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the url's path starts with the rule's; the longest (host
    and path together) wins, and of equals the one whose verdict sorts last, so
    block beats allow.  Rules with a null or an empty host fit nothing; a null
    path counts as ``/``.  Urls that no rule fits have a null rule and the
    verdict ``default``.  Every input row gives one row.  All columns travel
    through a sort, so select what is needed first.  ``parts`` is the number of
    groups that urls are dealt into (four per shuffle partition by default).
    """
    parts = parts or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hosts = (
        rules.where(F.length("host") > 0)
        .groupBy(_key(F.col("host")).alias("key"))
        .agg(
            F.collect_set(
                F.struct(
                    F.length(F.concat("host", F.coalesce("path", F.lit("/")))).alias("length"),
                    "verdict",
                    F.coalesce("path", F.lit("/")).alias("path"),
                    F.concat("host", F.coalesce("path", F.lit("/"))).alias("rule"),
                )
            ).alias("rules")
        )
        .withColumn("labels", F.size(F.split("key", r"\.")) - 1)
    )
    depth = hosts.agg(F.max("labels")).first()[0] or 0

    keep = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    urls = df.select(
        F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in keep)), F.lit(parts)).cast("int").alias("part"),
        _key(host_of(F.col(url))).alias("key"),
        F.lit(True).alias("is_url"),
        F.struct(*(F.col(f"`{c}`") for c in keep), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).alias("row"),
    )
    starts = hosts.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "key", F.lit(False).alias("is_url"), "labels", "rules"
    )
    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    active = [
        F.last(F.when(F.col("labels") == d, F.struct("key", "rules")), ignorenulls=True).over(sweep) for d in range(1, depth + 1)
    ]
    swept = urls.unionByName(starts, allowMissingColumns=True).withColumn(
        "stack", F.array(*active) if active else F.lit(None).cast("array<struct<key:string,rules:array<struct<length:int,verdict:string,path:string,rule:string>>>>")
    )
    key, path = F.col("key"), F.col("row.path")
    fitting = F.flatten(
        F.transform(
            F.filter("stack", lambda s: F.startswith(key, s["key"])), lambda s: F.filter(s["rules"], lambda r: F.startswith(path, r["path"]))
        )
    )
    judged = swept.where("is_url").select("row", F.array_max(fitting).alias("best"))
    return judged.select("row.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
