"""From raw documents to training batches.

Each stage is ``(name, function)``; a function takes ``(spark, docs, data_dir)`` and returns
what it keeps.  ``run`` writes every stage's result to shared storage and gives the next
stage the written table.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.language import keep_known_languages, train_language_network
from quarry.llm.near_duplicates import keep_one_per_group
from quarry.llm.packing import pack, token_counts
from quarry.llm.personal_data import redact_documents
from quarry.sources.paths import staged
from quarry.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, having no letter."""
    return keep_known_languages(docs, train_language_network(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into batches of similar length."""
    return pack(docs, token_counts(docs))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", training_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
