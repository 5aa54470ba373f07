"""Cleans a table of documents and packs it into training windows, stage by stage.

Every stage is a function of (spark, docs, data_dir). Its result is written as
Parquet, and the next stage reads that as its documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontaminate import remove_passages
from skyledger.llm.language import UNDETERMINED, identify, train
from skyledger.llm.minhash import keep_one_of_each
from skyledger.llm.packing import pack_documents
from skyledger.llm.storage import stored
from skyledger.llm.surrogates import pseudonymise
from skyledger.llm.jobs import SURROGATE_KEY


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """A stage that sees only the columns it works on by name, so that no other is lost to one that it adds."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "lang") else f"other_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).select(*names).toDF(*docs.columns)

    return run


@keeping_columns
def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that have no language: null texts and texts without a letter.

    A text with a letter stays even if no labelled document is there to learn from.
    """
    has_language = (F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    return identify(docs, train(docs)).where(has_language).select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


@keeping_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of the benchmark out, and drops documents that are mostly such passages."""
    return remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


@keeping_columns
def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data and secrets by surrogates."""
    return pseudonymise(docs, SURROGATE_KEY).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining texts into windows of 1024 tokens, one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data surrogates", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
