"""The table of current prices, kept up to date while quotes stream in.

Spark's state store remembers which quotes have counted and each month's latest and first price, so a
late row replaces nothing newer and a restart counts nothing twice.  Every batch brings the months that
changed; their rows are merged into the saved table, one partition a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.plans.quotes import CELL, current_price_columns, flatten_current, read_quotes
from agripanel.session import cut_lineage

CURRENT_SCHEMA = ("commodity string, market string, month date, price double, quote_id bigint, scraped_at timestamp, "
                  "first_price double, n_quotes bigint")


def read_saved(spark: SparkSession, table: str) -> DataFrame:
    """The saved current prices, or none yet."""
    return spark.read.schema(CURRENT_SCHEMA).option("ignoreMissingFiles", True).parquet(table)


def merge_changes(changed: DataFrame, table: str) -> None:
    """Put changed months of markets in the place of their saved rows.

    Only partitions of months that changed are written.  Merging the same rows again changes nothing.
    """
    spark = changed.sparkSession
    changed = cut_lineage(changed)
    if changed.isEmpty():
        return
    changed.limit(0).write.mode("append").partitionBy("month").parquet(table)  # so that the folder exists
    touched = changed.select("month").distinct()
    kept = read_saved(spark, table).join(F.broadcast(touched), "month", "left_semi").join(changed, CELL, "left_anti")
    merged = cut_lineage(kept.select(changed.columns).unionByName(changed))
    merged.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)


def follow_quotes(spark: SparkSession, source: str, schema, table: str, rejects: str, checkpoint: str,
                  names: str = "*", files_per_batch: int = 1000) -> DataFrame:
    """Take in all new quote files of the folder ``source`` whose names match, then stop; returns the saved current prices.

    Quotes may come in any order.  Unusable ones are appended to ``rejects`` with their reason.  Both
    streams keep their progress under ``checkpoint``: run again with the same places, they go on where they
    stopped, even if that was in the middle of a batch.
    """
    rows = lambda: read_quotes(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                               .option("pathGlobFilter", names).parquet(source))
    cells = (rows().where("reason is null").dropDuplicates(["quote_id"]).groupBy(*CELL)
             .agg(*[c.alias(n) for n, c in current_price_columns().items()]))
    prices = (flatten_current(cells).writeStream.outputMode("update").foreachBatch(lambda batch, _: merge_changes(batch, table))
              .option("checkpointLocation", f"{checkpoint}/prices").trigger(availableNow=True).start())
    unusable = (rows().where("reason is not null").select("quote_id", "commodity", "market", "month", "scraped_at", "reason").dropDuplicates(["quote_id"])
                .writeStream.format("parquet").option("path", rejects)
                .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
    prices.awaitTermination()
    unusable.awaitTermination()
    return read_saved(spark, table)
