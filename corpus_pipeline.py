"""Turning raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet under the
checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.bpe import encode
from barlytics.llm.decontamination import drop_leaked
from barlytics.llm.near_duplicates import near_duplicate_groups
from barlytics.llm.quality import is_good, score_quality
from barlytics.llm.recurring_lines import drop_recurring_lines
from barlytics.workspace import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by their estimated accuracy, call good."""
    return score_quality(docs, out="_quality").where(is_good(F.col("_quality"))).drop("_quality")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; ``n_chars`` follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return docs.select("doc_id", "lang", "source", encode(F.col("text")).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
