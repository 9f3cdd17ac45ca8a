"""Ready-made queries: functions of a session and a folder of tables that return a DataFrame.

They never change that folder. A query that runs a job gives it a scratch folder of its own, and a
query that runs a stream replays the archived messages. Beside each module, a `_sql` module states
the same results in DuckDB's SQL, which the tests compare them with.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import ingestion, insights, orders, recommender, sales, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Every query by its name."""
    return {
        name: function
        for module in (ingestion, insights, orders, recommender, sales, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
