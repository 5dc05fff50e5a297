"""The named queries by name, and the SQL that states their results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from raintide.plans import (
    archive,
    feed,
    history,
    models,
    network,
    quality,
    rainfall,
    reports,
    risk,
    stages,
    streams,
    tide,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feed,
    archive,
    tide,
    risk,
    history,
    reports,
    quality,
    rainfall,
    network,
    models,
    streams,
    stages,
)

_SQL_DIR = resources.files("raintide.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Every public function of the subject modules."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_result_sql(query: Query) -> str | None:
    """One DuckDB statement for a query's result over views named as the tables, if there is one.

    A file names the shared subqueries it builds on in a line ``-- uses: a, b as c``.
    """
    file = _SQL_DIR / f"{query.__name__}.sql"
    if not file.is_file():
        return None
    subqueries: dict[str, str] = {}

    def add(name: str, text: str) -> None:
        for line in _USES_PATTERN.findall(text):
            for entry in line.split(", "):
                used, _, alias = entry.partition(" as ")
                add(
                    alias or used,
                    (_SQL_DIR / "shared" / f"{used}.sql").read_text(encoding="utf-8"),
                )
        subqueries.setdefault(name, text)

    add("result", file.read_text(encoding="utf-8"))
    definitions = ",\n".join(
        f"{name} AS (\n{text})" for name, text in subqueries.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
