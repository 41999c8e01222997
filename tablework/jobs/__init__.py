"""Built-in jobs, with one package per domain.

Query functions take `(spark, data_dir)`, run a job against the tables in a data directory and return the result.
Any files they write go to a new directory in the cluster's shared workspace. The other functions take paths and
DataFrames, so you can run the same jobs on your own storage. Each `.sql` file contains the DuckDB reference
query for the function of the same name; the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    ]
    return collect_queries(*map(importlib.import_module, module_names))


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Collect the public functions that require only `(spark, data_dir)` and return a DataFrame, keyed by name."""
    functions = {
        name: f
        for module in modules
        for name, f in inspect.getmembers(module, inspect.isfunction)
    }
    return {
        name: functions[name]
        for name in sorted(functions)
        if _is_query(functions[name])
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
