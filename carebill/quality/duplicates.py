"""Entity resolution for duplicate patient records."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    unix_date,
)

from carebill.operators.components import connected_components
from carebill.operators.joins import skew_safe_join


def duplicate_patient_groups(patients: DataFrame) -> DataFrame:
    """Return ``(patient_id, group_id, group_size)``, where ``group_id`` is the group's lowest ID.

    Records match on tax ID digits, or on birth date plus either phone digits or case-insensitive
    email. Matches are transitive. Each record is linked only to the lowest ID with the same match
    key, so a common placeholder value adds just one edge per record.
    """
    match_keys = patients.select(
        col("patient_id").alias("high"),
        explode(_build_match_keys()).alias("identifier"),
    ).dropna()
    shared_keys = (
        match_keys.groupBy("identifier")
        .agg(F.min("high").alias("low"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = skew_safe_join(match_keys, shared_keys, ["identifier"], "inner").where(
        "high > low"
    )
    members = connected_components(edges.select("high", "low")).toDF(
        "patient_id", "group_id"
    )

    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = sizes.withColumn("patient_id", col("group_id"))
    grouped = skew_safe_join(members, sizes, ["group_id"]).unionByName(roots)
    return patients.join(grouped, "patient_id", "left").select(
        "patient_id",
        coalesce("group_id", "patient_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_match_keys() -> Column:
    """Build an array of a record's three string match keys, each null if a component is missing.

    Households share phones and emails, so those identify a person only with the birth date.
    """

    def build_key(key_type: str, value: Column, qualifier: Column) -> Column:
        return concat(lit(f"{key_type}:"), qualifier, lit(":"), nullif(value, lit("")))

    birth_epoch_day = unix_date("birth_date").cast("string")
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    return array(
        build_key("tax_id", regexp_replace("tax_id", "[^0-9]", ""), lit("")),
        build_key("phone", regexp_replace("phone", "[^0-9]", ""), birth_epoch_day),
        build_key("email", email, birth_epoch_day),
    )
