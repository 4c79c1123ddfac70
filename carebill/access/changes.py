"""Detect unauthorized statements that would still modify the tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from carebill.access.policy import PRACTICE_POLICY, AccessPolicy
from carebill.commands.base import REQUEST_ID, without_repeats
from carebill.operators.joins import union_all
from carebill.plans.queues import QUEUES
from carebill.runtime import map_concurrently
from carebill.tables import Tables

# One queue for each statement type that is logged with its arguments.
STAFF_QUEUES = (
    "items",
    "merged-lines",
    "new-invoices",
    "invoice-statuses",
    "appointment-statuses",
    "deletions",
)


def unauthorized_changes(
    db: Tables,
    actions: DataFrame,
    now: datetime,
    policy: AccessPolicy = PRACTICE_POLICY,
) -> DataFrame:
    """Return the statements that the policy denies but their queue would accept.

    Queues do not check authorization, so these denials are the most important to review. Each
    queue is evaluated independently against ``db``, and no table is modified.
    """

    def get_accepted_ids(queue_name: str) -> DataFrame:
        command = QUEUES[queue_name].command(now)
        requests = QUEUES[queue_name].pick(actions)
        decisions = command.decide(db, without_repeats(requests))
        return command.accepted(decisions).select(REQUEST_ID).toDF("action_id")

    accepted_ids = union_all(
        map_concurrently(actions.sparkSession, get_accepted_ids, STAFF_QUEUES).values()
    )
    statement_columns = [
        "action_id",
        "logged_at",
        "user_name",
        "privilege",
        "object_name",
    ]
    denied = actions.where(~policy.allows()).select(
        *statement_columns, "appointment_id", "invoice_id"
    )
    return denied.distinct().join(accepted_ids, "action_id", "left_semi")
