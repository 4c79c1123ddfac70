"""The role-based access policy model and the practice's default policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_contains, col, lit, map_from_arrays, when

Privileges = tuple[str, ...]

READ_PRIVILEGES = ("SELECT",)
WRITE_PRIVILEGES = ("SELECT", "INSERT", "UPDATE")
OWNER_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE")
EXECUTE_PRIVILEGES = ("EXECUTE",)


@dataclass(frozen=True)
class AccessPolicy:
    """A role-based access policy. ``grants`` maps each role to its privileges per object.

    The admin role has every privilege that applies to an object's type. Any object that is
    neither a view nor a routine is treated as a table, so tables added later are covered.
    """

    grants: Mapping[str, Mapping[str, Privileges]]
    views: tuple[str, ...]
    routines: tuple[str, ...]
    admin_role: str = "admin"

    @property
    def roles(self) -> list[str]:
        """The roles that have at least one privilege."""
        return sorted(
            {
                self.admin_role,
                *(role for role, role_grants in self.grants.items() if role_grants),
            }
        )

    @property
    def objects(self) -> list[str]:
        """The tables, views and routines referenced by the policy."""
        granted_objects = (
            name for role_grants in self.grants.values() for name in role_grants
        )
        return sorted({*granted_objects, *self.views, *self.routines})

    def privileges(self, role: str) -> Column:
        """Return the array of privileges that ``role`` has on a row's ``object_name``, or null."""
        object_name = col("object_name")
        if role != self.admin_role:
            return to_map_column(self.grants[role])[object_name]
        return (
            when(
                object_name.isin(list(self.routines)),
                _to_array_column(EXECUTE_PRIVILEGES),
            )
            .when(object_name.isin(list(self.views)), _to_array_column(READ_PRIVILEGES))
            .when(object_name.isNotNull(), _to_array_column(OWNER_PRIVILEGES))
        )

    def allows(self) -> Column:
        """Return whether any of a row's ``user_roles`` has its privilege on its object."""
        allowed = lit(False)
        for role in self.roles:
            has_privilege = array_contains(self.privileges(role), col("privilege"))
            allowed |= array_contains("user_roles", role) & has_privilege
        return allowed.eqNullSafe(True)


# Grants for the practice's two staff roles.
PRACTICE_POLICY = AccessPolicy(
    grants={
        "front_desk": {
            "patients": WRITE_PRIVILEGES,
            "doctors": READ_PRIVILEGES,
            "insurers": READ_PRIVILEGES,
            "coverages": WRITE_PRIVILEGES,
            "appointments": WRITE_PRIVILEGES,
            "price_list": READ_PRIVILEGES,
            "agenda": READ_PRIVILEGES,
            "appointments_on": EXECUTE_PRIVILEGES,
            "book_appointments": EXECUTE_PRIVILEGES,
        },
        "billing": {
            "patients": READ_PRIVILEGES,
            "doctors": READ_PRIVILEGES,
            "insurers": READ_PRIVILEGES,
            "appointments": READ_PRIVILEGES,
            "price_list": READ_PRIVILEGES,
            "appointment_procedures": WRITE_PRIVILEGES,
            "invoices": WRITE_PRIVILEGES,
            "invoice_items": WRITE_PRIVILEGES,
            "monthly_billing": READ_PRIVILEGES,
            "completed_by_insurer": EXECUTE_PRIVILEGES,
            "complete_and_bill": EXECUTE_PRIVILEGES,
        },
    },
    views=("agenda", "monthly_billing"),
    routines=(
        "appointments_on",
        "book_appointments",
        "completed_by_insurer",
        "complete_and_bill",
    ),
)

# The table privileges that each routine requires.
ROUTINE_REQUIRED_PRIVILEGES = {
    "appointments_on": {
        "patients": READ_PRIVILEGES,
        "doctors": READ_PRIVILEGES,
        "appointments": READ_PRIVILEGES,
    },
    "book_appointments": {
        "patients": READ_PRIVILEGES,
        "doctors": READ_PRIVILEGES,
        "appointments": ("SELECT", "INSERT"),
    },
    "completed_by_insurer": {
        "patients": READ_PRIVILEGES,
        "doctors": READ_PRIVILEGES,
        "coverages": READ_PRIVILEGES,
        "appointments": READ_PRIVILEGES,
    },
    "complete_and_bill": {
        "insurers": READ_PRIVILEGES,
        "coverages": READ_PRIVILEGES,
        "appointments": ("SELECT", "UPDATE"),
        "price_list": READ_PRIVILEGES,
        "appointment_procedures": WRITE_PRIVILEGES,
        "invoices": WRITE_PRIVILEGES,
        "invoice_items": ("SELECT", "INSERT"),
    },
}


def to_map_column(entries: Mapping[str, Column | Privileges]) -> Column:
    """Build a map column from ``entries`` so that policy lookups avoid a join."""
    values = (
        _to_array_column(value) if isinstance(value, tuple) else value
        for value in entries.values()
    )
    return map_from_arrays(lit(list(entries)), array(*values))


def _to_array_column(privileges: Privileges) -> Column:
    return lit(list(privileges))
