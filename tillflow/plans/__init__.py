"""End-to-end runs of the jobs over a recording of the feeds.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. The matching ``*_sql`` module
computes the same result in DuckDB SQL, as an independent check.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
