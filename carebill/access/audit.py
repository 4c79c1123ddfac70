"""Audit the statement log against a policy for denials and for effective and unused privileges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit

from carebill.access.policy import (
    PRACTICE_POLICY,
    ROUTINE_REQUIRED_PRIVILEGES,
    AccessPolicy,
    to_map_column,
)
from carebill.functions.calendar import hour_of
from carebill.operators.joins import skew_safe_join


def audit_access(
    actions: DataFrame, policy: AccessPolicy = PRACTICE_POLICY
) -> DataFrame:
    """Return ``(action_id, user_name, object_name, privilege, allowed)`` per distinct statement."""
    allowed = policy.allows().alias("allowed")
    return actions.select(
        "action_id", "user_name", "object_name", "privilege", allowed
    ).distinct()


def get_timestamped_access_decisions(
    actions: DataFrame, policy: AccessPolicy = PRACTICE_POLICY
) -> DataFrame:
    """Return ``(action_id, user_name, hour_start, denied)`` for statements with a timestamp."""
    return actions.where("logged_at IS NOT NULL").select(
        "action_id",
        "user_name",
        hour_of("logged_at").alias("hour_start"),
        (~policy.allows()).alias("denied"),
    )


def aggregate_access_by_hour(decisions: DataFrame) -> DataFrame:
    """Return ``(user_name, hour_start, action_count, denied_count)`` per user and hour.

    Expects the deduplicated output of ``get_timestamped_access_decisions``.
    """
    return decisions.groupBy("user_name", "hour_start").agg(
        count("*").alias("action_count"), count_if("denied").alias("denied_count")
    )


def build_role_grants(
    objects: DataFrame, policy: AccessPolicy = PRACTICE_POLICY
) -> DataFrame:
    """Return ``(role, object_name, privilege)`` for the objects in the policy or in ``objects``."""
    policy_objects = objects.sparkSession.tvf.explode(lit(policy.objects))
    privileges_by_role = to_map_column(
        {role: policy.privileges(role) for role in policy.roles}
    )
    return (
        objects.select("object_name")
        .union(policy_objects)
        .distinct()
        .select("object_name", explode(privileges_by_role).alias("role", "held"))
        .select("role", "object_name", explode("held").alias("privilege"))
    )


def resolve_inherited_privileges(
    memberships: DataFrame, grants: DataFrame
) -> DataFrame:
    """Join ``(user_name, role)`` rows to grants to get ``(user_name, object_name, privilege)``."""
    user_grants = skew_safe_join(memberships, grants, ["role"], "inner")
    return user_grants.select("user_name", "object_name", "privilege").distinct()


def get_effective_privileges(
    actions: DataFrame, policy: AccessPolicy = PRACTICE_POLICY
) -> DataFrame:
    """Return each user's privileges across all roles ever logged for that user."""
    user_actions = actions.where("user_name IS NOT NULL")
    memberships = user_actions.select(
        "user_name", explode("user_roles").alias("role")
    ).distinct()
    return resolve_inherited_privileges(memberships, build_role_grants(actions, policy))


def unused_privileges(
    actions: DataFrame, policy: AccessPolicy = PRACTICE_POLICY
) -> DataFrame:
    """Return the privileges a user has but never tried to use, as candidates for revocation."""
    granted = get_effective_privileges(actions, policy)
    return granted.join(
        actions.select(*granted.columns).distinct(), granted.columns, "left_anti"
    )


def routine_privilege_gaps(
    actions: DataFrame, policy: AccessPolicy = PRACTICE_POLICY
) -> DataFrame:
    """Return the table privileges that users are missing for the routines they may execute.

    The columns are ``(user_name, routine, object_name, privilege)``. If routines run with invoker
    rights, each row identifies an authorized call that will fail.
    """
    required_privileges = to_map_column(
        {
            routine: to_map_column(tables)
            for routine, tables in ROUTINE_REQUIRED_PRIVILEGES.items()
        }
    )
    granted = get_effective_privileges(actions, policy)
    return (
        granted.where("privilege = 'EXECUTE'")
        .selectExpr("user_name", "object_name AS routine")
        .select(
            "*",
            explode(required_privileges[col("routine")]).alias("object_name", "needed"),
        )
        .withColumn("privilege", explode("needed"))
        .join(granted, granted.columns, "left_anti")
        .select("user_name", "routine", "object_name", "privilege")
    )
