"""Predefined jobs over a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

They apply the library to the tables read by :class:`mensario.Tables`. Jobs that publish or
convert write under ``spark.checkpoint.dir`` and never modify the input folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's modules, keyed by name."""
    queries = {}
    for info in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not info.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            queries |= {name: f for name, f in functions if f.__module__ == info.name}
    return {name: queries[name] for name in sorted(queries) if not name.startswith("_")}
