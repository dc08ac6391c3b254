"""Incremental ingestion of saved price pages.

A fetcher keeps saving pages into a folder of Parquet files.  This stream reads
only files it has not seen (the file source's checkpoint remembers them),
extracts market rows and quarantines rejects, and appends both.  A restarted
run therefore processes exactly the new pages: pages already ingested are never
parsed again, and a rejected page is re-tried only when a new copy is saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agripanel.sources.pages import MIN_BYTES, page_rejects, parse_price_pages

PAGES_SCHEMA = "page_id bigint, path string, fetched_at timestamp, html string"


def ingest_pages(spark: SparkSession, pages_dir: str, checkpoint: str, rows_out: str, rejects_out: str,
                 min_bytes: int = MIN_BYTES, max_files_per_batch: int = 1000) -> None:
    """Process every page file not yet seen, then stop (available-now trigger).

    ``rows_out`` receives parsed market rows and ``rejects_out`` one row per page
    that yields none, with its reason; both are appended as Parquet.
    """
    stream = (spark.readStream.schema(PAGES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(pages_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parse_price_pages(batch, min_bytes).write.mode("append").parquet(rows_out)
        page_rejects(batch, min_bytes).write.mode("append").parquet(rejects_out)
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
