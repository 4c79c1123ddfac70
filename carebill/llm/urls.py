"""URL allowlist and blocklist matching against rule tables of any size, in pure Spark SQL.

With its labels reversed, a host shares a prefix with all its subdomains, as does a rule's path with
its subpaths. Keys with a common prefix form an interval in sort order, and any two such intervals
are either nested or disjoint. URLs and interval endpoints are therefore sorted together, and a
sweep-line pass maintains the stack of active rules.

Hosts and paths nest independently, so there are two sweeps: the first finds the rule hosts that
match each URL, and the second finds the longest matching path rule for each of those hosts. Only
one stack per partition is broadcast, and range partitioning spreads a hot host across partitions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from carebill.llm.frames import run_with_cleanup, sanitize_text
from carebill.operators.joins import skew_safe_join
from carebill.operators.ordering import running_sums
from carebill.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_USERINFO_OR_PORT_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys
# with that prefix.
_UPPER_BOUND_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then
    the longer host, then block over allow. If none matches, ``rule`` is null and the verdict is
    ``default``. Hosts are ASCII-lowercased, and ``bare_hosts`` strips userinfo, the port and a
    trailing dot, which could otherwise be used to bypass the rules.

    All rows are preserved, including duplicates. A null URL, or one without ``://``, gets an empty
    host and path and no rule. Rules with no host or an unknown verdict are ignored, and a null rule
    path matches all paths. Either table may be empty. Existing columns with the four output names
    are overwritten.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(host, _USERINFO_OR_PORT_PATTERN, "")
    pages = pages.withColumns({"host": _lowercase_ascii(host), "path": path}).drop(
        "rule", "verdict"
    )
    urls = pages.select("host", "path").distinct()
    matches = run_with_cleanup(
        pages.sparkSession,
        lambda: _resolve_matching_rules(urls, _normalize_rules(rules)),
    )
    # Hint a sort-merge join: URLs compress so well that Spark's file-size estimate would trigger
    # an oversized broadcast.
    joined = skew_safe_join(pages, matches.hint("merge"), ["host", "path"])
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    domain = _reverse_host_labels(_lowercase_ascii(sanitize_text("host")))
    return (
        rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(domain.alias("domain"), sanitize_text("path").alias("path"))
        .agg(bool_or(col("verdict") == BLOCK).cast("int").alias("blocks"))
    )


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule and its verdict for each (host, path) with a match.

    An active rule is a prefix of the current key, so it can be reconstructed from its length. A
    path rule's code also stores its verdict in the lowest bit.
    """
    domain_prefixes = rules.select(
        col("domain").alias("key"), length("domain").alias("code")
    )
    keyed_by_host = materialize(
        urls.withColumn("key", _reverse_host_labels(col("host")))
    )
    host_matches = (
        _sweep_prefixes(keyed_by_host, domain_prefixes.distinct())
        .select("host", "path", "key", explode("stack").alias("code"))
        .select("host", "path", left("key", "code").alias("domain"))
    )

    key = concat_ws("/", "domain", "path").alias("key")
    path_prefixes = rules.select(
        key, (2 * (length("path") + 1) + col("blocks")).alias("code")
    )
    path_matches = _sweep_prefixes(
        materialize(host_matches.select("*", key)), path_prefixes
    ).where("size(stack) > 0")

    top_code = try_element_at("stack", lit(-1))
    host_length = length("domain") - 1
    rule = concat(
        right("host", host_length), left("path", (top_code / 2).cast("int") - 1)
    )
    verdict = when(top_code % 2 == 1, BLOCK).otherwise(ALLOW)
    precedence = struct(
        length(rule), host_length, rule.alias("rule"), verdict.alias("verdict")
    )
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(precedence).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _sweep_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``: the positive ``code`` of each prefix of the point's ``key``, shortest first.

    A prefix's level is its nesting depth. Its start event pushes its code by adding it to that
    level's running sum, and its end event pops the code by subtracting it.
    """
    position = col("key").cast("binary").alias("position")
    starts = prefixes.select(position, lit(1).alias("step"), "code")
    ends = prefixes.select(concat(position, lit(_UPPER_BOUND_BYTE)), lit(-1), "code")
    endpoints = running_sums(
        starts.union(ends), [], ["position"], {"level": col("step")}
    )
    endpoints = materialize(
        endpoints.withColumn("level", expr("level + IF(step < 0, 1, 0)"))
    )
    level_deltas = {
        f"level_{level}": when(col("level") == level, col("step") * col("code"))
        for level in range(1, (endpoints.agg(F.max("level")).first()[0] or 1) + 1)
    }
    point_events = points.select(
        position, lit(0).alias("step"), struct("*").alias("point")
    )
    events = endpoints.unionByName(point_events, allowMissingColumns=True)
    level_sums = running_sums(
        events, [], ["position", desc("step"), xxhash64("point")], level_deltas
    )
    stack = F.filter(array(*level_deltas), lambda code: code > 0)
    return level_sums.where("step = 0").select("point.*", stack.alias("stack"))


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host_labels(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``.

    The trailing dot ensures that prefixes match only on label boundaries.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
