"""Record batches in parts, so that a task holds the working data of a few documents only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def in_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
