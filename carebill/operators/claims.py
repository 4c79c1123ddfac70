"""Resolve ordered claims and releases of exclusive resources without a sequential replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnull, lit, when

from carebill.operators.joins import skew_safe_join
from carebill.operators.ordering import running_minima
from carebill.operators.ranges import HIGHEST, LOWEST
from carebill.runtime import materialize, materialize_all


def find_rejected_claims(events: DataFrame) -> DataFrame:
    """Return the ``turn`` of each claim whose resource is held by others and not by its owner.

    Each event has a ``resource``, an ``owner`` that only ever uses that resource, a unique sequence
    number ``turn``, and ``wants``: true for a claim, false for a release. A claim with a null
    ``turn`` is held from the start.

    A granted claim lasts until its owner's next release, and the first claim after that is granted
    next. The granted claims of a resource therefore form a linked list, which is traversed by
    pointer jumping. Even a heavily skewed resource is distributed across many tasks.
    """
    is_contended = (F.min("owner") != F.max("owner")) & (count("turn") > 0)
    contention = (
        events.where("wants").groupBy("resource").agg(is_contended.alias("rivalry"))
    )
    events = materialize(
        skew_safe_join(events, contention.where("rivalry"), ["resource"], "left_semi")
    )
    if events.isEmpty():
        return events.select("turn")
    release_turn = when(~col("wants"), col("turn")).otherwise(HIGHEST)
    with_next_release = running_minima(
        events, ["owner"], [desc("turn")], {"until": release_turn}
    )
    claims = materialize(with_next_release.where("wants"))

    granted = claims.join(
        _find_reachable_claims(_find_successors(claims)), "turn", "left_semi"
    )
    hold_intervals = granted.unionByName(claims.where("turn IS NULL")).select(
        "owner", "until", coalesce("turn", lit(LOWEST)).alias("since")
    )
    resolved = skew_safe_join(
        claims.where("turn IS NOT NULL"), hold_intervals, ["owner", "until"]
    )
    return resolved.where("since IS NULL OR since > turn").select("turn")


def _find_successors(claims: DataFrame) -> DataFrame:
    """Map each claim's ``turn`` to the ``next`` claim after its release. Null marks the list head."""
    first_free_turn = F.max(when(isnull("turn"), col("until")).otherwise(LOWEST))
    new_claims = claims.where("turn IS NOT NULL")
    timeline = (
        new_claims.selectExpr("resource", "turn AS moment", "turn AS offered")
        .unionByName(new_claims.selectExpr("resource", "until AS moment", "turn"), True)
        .unionByName(
            claims.groupBy("resource").agg(first_free_turn.alias("moment")), True
        )
    )
    order = [desc("moment"), "turn"]
    linked = running_minima(timeline, ["resource"], order, {"next": col("offered")})
    return materialize(
        linked.where("offered IS NULL AND next IS NOT NULL").select("turn", "next")
    )


def _find_reachable_claims(successors: DataFrame) -> DataFrame:
    """Return every ``turn`` reachable from a list head, using pointer jumping."""
    reached = successors.where("turn IS NULL").selectExpr("next AS turn")
    jumps = successors.where("turn IS NOT NULL")
    while not jumps.isEmpty():
        newly_reached = jumps.join(reached, "turn", "left_semi").select("next")
        doubled_jumps = skew_safe_join(
            jumps.toDF("turn", "via"), jumps.toDF("via", "next"), ["via"], "inner"
        )
        reached, jumps = materialize_all(
            reached.union(newly_reached), doubled_jumps.select("turn", "next")
        )
    return reached
