"""JSON property objects for graph vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column) -> Column:
    """JSON object text with the given keys in order; NULL values are kept."""
    return F.to_json(F.struct(*[value.alias(key) for key, value in fields.items()]),
                     {"ignoreNullFields": "false"})
