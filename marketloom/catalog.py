"""Job registry, and the reference SQL that defines the expected output of most jobs.

The SQL lives in each package's `sql` folder. It runs on DuckDB against the input tables and
favours simplicity over scalability. The tests compare the Spark jobs' output against it.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "analytics", "models", "reports", "streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = (
        importlib.import_module(f"marketloom.{package}.jobs") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (resources.files(f"marketloom.{package}") / "sql").iterdir()
    }


def plain_sql(name: str) -> str:
    """Build a single statement from a SQL file, including its `-- uses:` dependencies as CTEs."""
    files = sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", files[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{files[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
