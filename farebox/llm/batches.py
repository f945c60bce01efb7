"""Reading documents inside tasks, a bounded piece of a batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text that a task turns into Python strings at once (one longer
#: text makes a block of its own).
BLOCK_BYTES = 4 << 20


def text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts take about `limit` bytes."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def texts_of(block: pa.RecordBatch) -> list[str]:
    """The texts of a block; a null is an empty text."""
    return [t or "" for t in block["text"].to_pylist()]


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns that text operators read."""
    return docs.select("doc_id", "text")
