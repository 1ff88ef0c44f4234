"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.sources.store import new_run_root

SLICE_BYTES = 4 << 20  # of a batch worked on at a time


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    It cuts the lineage as ``checkpoint()`` does, in fewer bytes and with column pruning, so a
    result that several later steps read is computed once and survives lost executors.
    """
    path = new_run_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with a null text as the empty text."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(data: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """``data`` in runs of rows of about ``SLICE_BYTES``, without copying it; none if it is empty.

    What is made of a row takes several times its bytes, so a whole batch at once would take
    hundreds of megabytes, which a Python worker then keeps."""
    rows = max(1, len(data) * SLICE_BYTES // max(1, data.nbytes))
    return (data.slice(i, rows) for i in range(0, len(data), rows))


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``make`` to the rows of each Arrow batch, a slice at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(make, slices(batch))

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, without decoding them; only a slice of them is held at a time."""
    for part in slices(column):
        yield from part.cast(pa.binary()).to_pylist()
