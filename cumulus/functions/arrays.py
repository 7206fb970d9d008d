"""Array helpers with the one-based, NULL-tolerant indexing of SQL arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nth(array: Column | str, index: int) -> Column:
    """Element ``index`` (1-based; negative counts from the end), NULL if absent."""
    array = F.col(array) if isinstance(array, str) else array
    return F.try_element_at(array, F.lit(index))
