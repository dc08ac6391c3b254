"""From raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agripanel.llm import jobs, mixing, near_duplicates, packing, toxicity
from agripanel.session import run_folder
from agripanel.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below a half; those without text stay."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return docs.where(toxicity.toxicity_score(docs, toxicity.train_toxicity(docs, labels)) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share of the token budget asks for."""
    return mixing.mix_sources(docs, jobs.source_levels())[0]


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_copies), ("source mixture", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written and read again in the shared work folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
