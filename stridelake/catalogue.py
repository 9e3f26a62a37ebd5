"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridelake.models import queries as models
from stridelake.plans.activities import queries as activities
from stridelake.plans.benefits import queries as benefits
from stridelake.plans.changes import queries as changes
from stridelake.plans.commute import queries as commute
from stridelake.plans.feed import queries as feed
from stridelake.plans.hr import queries as hr
from stridelake.plans.lake import queries as lake
from stridelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in the ``queries`` modules with the signature ``(spark, data_dir)``."""
    return {
        name: function
        for module in (
            hr,
            feed,
            commute,
            benefits,
            activities,
            changes,
            lake,
            streaming,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
