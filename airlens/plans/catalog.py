"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airlens.plans import (
    analytics,
    cities,
    dashboard,
    etl,
    gold,
    models,
    quality,
    responses,
    runs,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            cities,
            responses,
            gold,
            etl,
            dashboard,
            runs,
            quality,
            analytics,
            streams,
            models,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
