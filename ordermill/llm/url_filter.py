"""Allow and block lists for page addresses, looked up in Bloom filter cascades."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.bloom_cascade import listed_keys
from ordermill.llm.shared import read_table

# Host and path of each rule.
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]
# Words that name what unwanted sites sell or do, as they stand in host names.
UNWANTED = ["ads", "adult", "bets", "casino", "malware", "pills", "porn", "spam", "warez", "xxx"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty where the url is null or has no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_keys(labels: list[int], lengths: list[int]) -> Column:
    """What rules for ``host`` and ``path`` can look like.

    Those are the last labels of the host followed by the start of the path,
    for each number of labels and length of path that rules have.
    """
    keys = [F.when((F.size(F.split("host", "\\.")) >= n) & (F.length("path") >= m) & (F.col("host") != ""),
                   F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)))
            for n in labels for m in lengths]
    return F.array_compact(F.array(*keys))


def shapes(rules: DataFrame) -> tuple[list[int], list[int]]:
    """The numbers of host labels and the path lengths that occur in ``rules (key)``."""
    host = F.substring_index("key", "/", 1)
    found = rules.agg(F.collect_set(F.size(F.split(host, "\\."))),
                      F.collect_set(F.length("key") - F.length(host))).first()
    return sorted(found[0]), sorted(found[1])


def longest(keys: str) -> Column:
    return F.array_max(F.transform(keys, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))


def unwanted_hosts(hosts: DataFrame, words: list[str]) -> DataFrame:
    """Block list from host names: from the first label that holds an unwanted word to the end."""
    word = f"(?:^|[.])((?:[^.]*-)?(?:{'|'.join(words)})(?:-[^.]*)?[.].*)$"
    return hosts.select(F.regexp_extract("host", word, 1).alias("key")).filter("key != ''").distinct()


def judge_urls(pages: DataFrame, allowed: DataFrame, blocked: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``allowed`` and ``blocked`` hold rules as ``key``: a host, which stands for
    its subdomains too, and the start of a path.  The longest rule that fits
    decides; a rule on both lists blocks.  Where none fits, pages on
    ``blocked_hosts`` or their subdomains are blocked and all others allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels, lengths = shapes(allowed.unionByName(blocked))
    rows = rows.withColumn("keys", rule_keys(labels, lengths)).withColumn("hosts", rule_keys(
        shapes(blocked_hosts)[0], [0]))
    for keys, listed, found in (("keys", allowed, "allow"), ("keys", blocked, "block"),
                                ("hosts", blocked_hosts, "unwanted")):
        rows = listed_keys(rows, keys, listed, found)
    allow, block = longest("allow"), longest("block")
    blocks = F.when(block.isNull() & allow.isNull(), F.size("unwanted") > 0).otherwise(
        block.isNotNull() & (allow.isNull() | (block >= allow)))
    return rows.select("page_id", "host", "path", F.greatest(allow, block)["key"].alias("rule"),
                       F.when(blocks, "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page address with the rule that decides on it and the verdict."""
    pages = read_table(spark, tables, "pages")
    rules = {name: spark.createDataFrame([(key,) for key in keys], "key string")
             for name, keys in (("allowed", ALLOWED), ("blocked", BLOCKED))}
    hosts = pages.select(host_and_path(F.col("url"))[0].alias("host"))
    return judge_urls(pages, **rules, blocked_hosts=unwanted_hosts(hosts, UNWANTED))
