"""``Tables``: the state of the practice as nine DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from carebill.operators.joins import union_all
from carebill.operators.mutations import Change
from carebill.schema import TABLES


class Tables:
    """An immutable collection of the stored tables, each opened lazily on first access.

    Access a table as ``db.patients`` or ``db["patients"]``. ``counters`` holds the last id
    assigned per table, where known.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        counters: Mapping[str, int] | None = None,
    ) -> None:
        self._open = cache(open_table)
        self._counters = dict(counters or {})
        self._replaced: frozenset[str] = frozenset()

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(TABLES[name].name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"No table is named {name!r}")
        return self[name]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables replaced."""
        if unknown := sorted(overrides.keys() - TABLES.keys()):
            raise KeyError(f"Unknown tables: {unknown}")
        updated = Tables(
            lambda name: (overrides if name in overrides else self)[name],
            self._counters,
        )
        updated._replaced = self._replaced.union(overrides)
        return updated

    def apply(self, changes: Mapping[str, Change]) -> Tables:
        """Return a copy with ``changes`` applied lazily. Nothing is computed or written."""
        return self.replace(
            **{name: change.apply(self[name]) for name, change in changes.items()}
        )

    def last_id(self, name: str) -> int:
        """Return the table's id high-water mark, after which new ids are assigned.

        A counter avoids a table scan and prevents the ids of deleted rows from being reused.
        """
        if name in self._counters and name not in self._replaced:
            return self._counters[name]
        max_id = _max_id(self, name).first()["last_id"]
        return max(max_id, self._counters.get(name, max_id))


def id_high_water(db: Tables) -> DataFrame:
    """Return ``(table_name, last_id)`` with the max id of each id-keyed table, or 1 if empty."""
    return union_all(
        _max_id(db, name) for name, table in TABLES.items() if table.id_column
    )


def _max_id(db: Tables, name: str) -> DataFrame:
    max_id = coalesce(F.max(TABLES[name].id_column), lit(1))
    return db[name].agg(lit(name).alias("table_name"), max_id.alias("last_id"))
