"""From raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works
on; ``folder`` holds the tables as ``<name>.parquet``. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import line_dedup, packing, simhash, substring_dedup, token_counts, toxicity
from martlane.llm.batches import read_table
from martlane.session import new_run_dir


def _resized(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents scored as toxic by a model of the labelled ones."""
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"), F.lit(True))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that five or more documents share in one of them."""
    return _resized(line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the largest
    ``doc_id``, since that is also where a shared line was left."""
    return simhash.without_near_duplicates(docs, largest=True)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 35 words and more that occur elsewhere too."""
    return _resized(substring_dedup.without_repeats(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in windows of 2048."""
    return packing.pack_documents(docs, token_counts.tokenizer_text(token_counts.TOKENIZER))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is a stored table."""
    docs, root = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
