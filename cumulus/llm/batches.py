"""Arrow batches cut into runs of rows with a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def by_text_size(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose texts total about ``max_bytes`` (always at least one row).

    What a task computes from a slice then fits in memory whatever the batch
    held; a text larger than the bound is a slice of its own, never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if row > start and total + size > max_bytes:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
