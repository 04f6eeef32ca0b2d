"""Discover the named queries and their reference SQL statements."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

from followthrough import plans

# A statement declares its dependencies on lines such as "-- uses: keyed_leads, lead_outcomes".
# An alias such as "past_leads AS leads" makes `leads` resolve to `past_leads` in the statements listed after it.
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _list_query_packages() -> list[str]:
    return [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
        if module.ispkg
    ]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in package order."""
    modules = [
        import_module(f"{package}.queries") for package in _list_query_packages()
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    files = (
        file
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_sql_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for `name`."""
    return name in _load_sql_statements()


def build_sql_statement(name: str) -> str:
    """Build the DuckDB statement for `name`, inlining its dependencies as CTEs so it reads only the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_statements()[cte_name]
        for entry in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            dependency, _, alias = entry.partition(" AS ")
            if dependency not in ctes:
                add_cte(dependency)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
