"""Corpus jobs over a folder of Parquet tables, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm import licenses, mixing, near_duplicates, packing, pieces, search, sharding, token_alignment, toxicity
from agripanel.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_levels() -> list:
    """The source tree of documents: long or short texts, then language, then source."""
    form = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return [form, F.col("lang"), F.col("source")]


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or contained in each document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece tokens of each document."""
    return pieces.count_tokens(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts, in Hilbert order of language, source and text length."""
    docs = _table(spark, folder, "documents")
    length = F.lpad(F.floor(F.log2(F.length(F.coalesce("text", F.lit(""))) + F.lit(1))).cast("string"), 2, "0")
    plan = sharding.hilbert_shards(docs, [F.col("lang"), F.col("source"), length])
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "curve")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is read so that small sources weigh more."""
    return mixing.mix_sources(_table(spark, folder, "documents"), source_levels())[1]


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", search.whole_terms(F.col("embedding")).alias("terms"))
    return search.top_k(vectors, F.col("vec_id") % 50 == 0)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
