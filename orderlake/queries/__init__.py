"""Predefined queries over a directory of shop tables: `query(spark, data_dir)` returns a DataFrame.

See `folder` for the directory layout. Queries treat the directory as read-only: those that run a job
redirect its output to a scratch directory and return that output. A `<QUERY>_SQL` constant next to a
query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_query(member)
    }
