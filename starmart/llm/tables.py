"""Reading the corpus tables, keeping intermediate results, and the shared notion of a word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.files import source_path, write_table
from starmart.sources.storage import new_location

# A word is a longest run of anything but space, tab, line feed, vertical tab, form feed and
# carriage return. ``bytes.split()`` cuts at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(source_path(root, name)).select(*columns)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and return the stored rows.

    Used where several later steps read the same rows: they are computed once, pruned by column
    when read again, and survive a lost executor.
    """
    path = new_location(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: str = "text"):
    """The UTF-8 bytes of a text column; a NULL text counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def map_rows(
    df: DataFrame, make: Callable[[pa.RecordBatch], Iterable[list]], schema: str, text_limit: int | None = None
) -> DataFrame:
    """``df`` through a function from an Arrow batch to the columns of its result, batch by batch.

    With ``text_limit``, batches are cut so that the bytes of the last column stay near that limit.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [0] if batch.num_rows else []
            if text_limit and starts:
                sizes = pc.cumulative_sum(pc.cast(pc.binary_length(batch.columns[-1]), pa.int64())).to_numpy()
                part = sizes // text_limit
                starts += (np.flatnonzero(part[1:] != part[:-1]) + 1).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                columns = make(batch.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return df.mapInArrow(run, schema)
