"""Allow and block rules for URLs: the longest rule that fits a URL decides.

Hosts are turned into keys with their labels reversed, so that a host and all its subdomains are one interval of keys
and intervals either nest or lie apart. URLs are range-partitioned by key; each partition gets the rules whose intervals
reach into it, and one sweep over both in key order keeps a stack of the rules that are open at each URL.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
JUDGED = "id long, host string, path string, rule string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def host_key(host: Column) -> Column:
    """Labels of a host from the last to the first, each with a dot after it; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(default: str):
    """A group function that finds each URL's rule. Both tables belong to one range of keys."""

    def run(urls: pa.Table, rules: pa.Table) -> pa.Table:
        urls = urls.sort_by("key")
        # Where intervals start together, the wider one comes first, as only nested ones may lie above it.
        waiting = sorted(rules.to_pylist(), key=lambda r: (r["low"], [-ord(c) for c in r["high"]]), reverse=True)
        active, found, verdicts = [], [], []
        for key, host, path in zip(*(urls.column(c).to_pylist() for c in ("key", "host", "path"))):
            while waiting and waiting[-1]["low"] <= key:
                rule = waiting.pop()
                while active and active[-1]["high"] <= rule["low"]:
                    active.pop()
                active.append(rule)
            while active and active[-1]["high"] <= key:
                active.pop()
            fitting = [r for r in active if path.startswith(r["rule_path"])]
            best = max(fitting, key=lambda r: (len(r["rule"]), len(r["low"]), r["rule"], r["action"]), default=None)
            found.append(best and best["rule"])
            verdicts.append(best["action"] if best else default)
        return pa.table({"id": urls.column("id"), "host": urls.column("host"), "path": urls.column("path"),
                         "rule": pa.array(found, pa.string()), "verdict": pa.array(verdicts, pa.string())})

    return run


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)`` per row of ``urls``.

    A rule ``(host, path, action)`` fits its host and all subdomains where the URL's path starts with the rule's path.
    The longest fitting rule, host and path together, gives the verdict; without one, ``rule`` is null and the verdict
    ``default``. Rules with a null are ignored. Null URLs and those without ``://`` have an empty host, which no rule
    fits. Repeated rows are judged each, and other columns are ignored. A URL that very many rows share is spread over
    partitions by row id.
    """
    host, path = host_and_path(F.col(url_col))
    keyed = urls.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
    keyed = keyed.withColumn("key", host_key(F.col("host"))).repartitionByRange("key", "path", "id")
    keyed = cut_lineage(keyed.withColumn("part", F.spark_partition_id()))
    spans = keyed.groupBy(F.col("part").alias("reached")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    low = host_key(F.translate("host", UPPER, LOWER))
    # "/" follows "." in order, so it ends the interval of all keys that start with the rule's key.
    ranges = rules.dropna(subset=["host", "path", "action"]).filter("host != ''").select(
        low.alias("low"), F.concat(F.expr("substring(low, 1, length(low) - 1)"), F.lit("/")).alias("high"),
        F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"), "action")
    ranges = ranges.join(spans, (F.col("low") <= F.col("last")) & (F.col("high") > F.col("first"))).drop("first", "last")
    judged = keyed.groupBy("part").cogroup(ranges.groupBy("reached")).applyInArrow(_sweep(default), JUDGED)
    return judged.withColumnRenamed("id", id_col)
