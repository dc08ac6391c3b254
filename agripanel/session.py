"""Session settings and the shared work folder used to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects: adaptive execution to coalesce small
# shuffles, split skewed join partitions and switch to broadcast joins at run time
# from measured sizes; UTC so that months never shift with the cluster's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "agripanel", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``, or one in the warehouse.

    Both are places that every executor of a cluster can reach, so a job never
    needs a machine-local folder and writes its tables whatever the session names.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared work folder.

    Later steps, and retries after a lost executor, read the saved rows instead of
    repeating what led to them.  Spark removes the files once nothing refers to them
    if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job inside the shared work folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def saved_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where ``save_tables`` keeps the table ``name`` made from the inputs in ``folder``."""
    return f"{work_dir(spark)}/tables-{crc32(folder.rstrip('/').encode()):08x}/{name}"


def save_tables(spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Build tables side by side, save them under their fixed names and read them back.

    All are first written to a folder of this run.  Only when every one has succeeded do they replace
    the tables of an earlier run, so a failure leaves those as they were.  DataFrames that still read
    the earlier tables must not be used any more.
    """
    staged = run_folder(spark, "staged")

    def write(name: str) -> None:
        builders[name]().write.parquet(f"{staged}/{name}")

    try:
        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            list(pool.map(write, builders))
        for name in builders:
            spark.read.parquet(f"{staged}/{name}").write.mode("overwrite").parquet(saved_path(spark, folder, name))
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staged)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    return {name: spark.read.parquet(saved_path(spark, folder, name)) for name in builders}


def save_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Save one table under its fixed name, see ``save_tables``."""
    return save_tables(df.sparkSession, folder, {name: lambda: df})[name]
