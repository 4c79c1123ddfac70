"""Assignment of doctors to peer groups by specialty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, nullif, replace


def assign_peer_groups(doctors: DataFrame) -> DataFrame:
    """Return ``(doctor_id, peer_group)``: the lowercased specialty without spaces, null if blank."""
    normalized_specialty = lower(replace("specialty", lit(" ")))
    return doctors.select(
        "doctor_id", nullif(normalized_specialty, lit("")).alias("peer_group")
    )
