"""Predefined queries over an export. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries bind the plans and jobs to the tables of an export, using the example desk's settings by default.
A query that persists data writes it to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file with the same name next to a query holds its DuckDB reference implementation, written for
clarity rather than scale. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{subpackage}")
            for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(query: Callable) -> str | None:
    """Return a query's DuckDB reference SQL, which reads views named after the tables, or None if it has none.

    A ``$name`` placeholder expands to the shared SQL fragment in this directory's ``name.sql``.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _render_sql_template(sql_path) if sql_path.exists() else None


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8"))
    fragments = {
        name: _render_sql_template(Path(__file__).with_name(f"{name}.sql"))
        for name in template.get_identifiers()
    }
    return template.substitute(fragments)
