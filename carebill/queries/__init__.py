"""Entry points for all jobs and reports, with the signature ``query(spark, folder) -> DataFrame``.

``folder`` contains the tables and feeds as ``<name>.parquet`` and is never modified; reports also
accept a store directory. Jobs that modify tables run end to end, including writes, against a trial
store under the session's checkpoint directory, and their results are read back from that store.

The accompanying ``*_sql.py`` modules define equivalent DuckDB SQL. These reference implementations
favour readability over performance, and the tests validate the Spark queries against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carebill.queries import (
    billing,
    booking,
    estimates,
    finance,
    front_desk,
    invoices,
    quality,
    storage,
    streams,
)

QUERY_MODULES = (
    storage,
    booking,
    billing,
    invoices,
    front_desk,
    finance,
    quality,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
