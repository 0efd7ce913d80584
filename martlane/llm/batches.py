"""Arrow helpers for steps that read whole texts in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.session import ship_once

SLICE_BYTES = 4_000_000


def slices(
    batches: Iterable[pa.RecordBatch],
    text: str,
    limit: int = SLICE_BYTES,
    length: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most ``limit`` bytes of text (or
    whatever ``length`` measures).

    A longer text is a slice of its own, so memory follows the longest text
    and not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        begin, total = 0, 0
        for row, n in enumerate(size.tolist()):
            if total and total + n > limit:
                yield batch.slice(begin, row - begin)
                begin, total = row, 0
            total += n
        yield batch.slice(begin)


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    """The texts of a slice; null counts as empty."""
    return [x or "" for x in batch.column(text).to_pylist()]


def map_slices(
    df: DataFrame,
    text: str,
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``step`` to every slice of ``df``; it returns a batch of ``schema``."""
    ship_once(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, limit):
            yield step(part)

    return df.mapInArrow(run, schema)


def repeat_by(counts: np.ndarray) -> np.ndarray:
    """``counts`` [2, 0, 3] as row numbers [0, 0, 2, 2, 2]."""
    return np.repeat(np.arange(len(counts)), counts)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files on executors' disks.

    Otherwise these stay until the driver's next garbage collection, beside
    those of the steps that follow.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def carried(docs: DataFrame, text: str) -> list:
    """``row`` (all columns but the text) and ``text``, for a step that replaces
    texts; whatever the other columns are called, they can't clash."""
    others = [docs[f"`{c}`"] for c in docs.columns if c != text]
    return [F.struct(*others).alias("row") if others else F.lit(None).cast("struct<none:int>").alias("row"), docs[text].alias("text")]


def restored(df: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``row`` and ``text``."""
    return df.select(*(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
