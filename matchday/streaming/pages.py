"""Ingest saved fixture pages as they arrive in a landing folder.

The landing folder receives one Parquet file per saved page (the columns of
``page_files``).  A Structured Streaming file source picks up new files; the
source's checkpoint records which files each micro-batch read, so a stopped
stream resumes with the next unread file.  Each micro-batch is scraped
exactly like ``scrape_matches`` and written with ``foreachBatch`` into
partitions named by the batch id: if a batch is replayed after a failure it
overwrites its own partition, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import scrape as P
from matchday.plans.store import TableStore
from matchday.sources.tables import PAGE_FILES

MATCHES = "stream_raw_matches"
REJECTS = "stream_match_rejects"


def _write_batch(store: TableStore):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Parsed once, used for both outputs; a lost partition is recomputed from the batch's files.
        typed = P.typed_fixture_rows(batch).persist()
        valid, rejects = P.split_fixtures(typed)
        for df, name in ((valid, MATCHES), (rejects, REJECTS)):
            (
                df.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(store.path(name))
            )
        typed.unpersist()

    return write


def ingest_pages(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the page stream over everything that has arrived, then return the raw rows.

    ``availableNow`` processes all files present at start in micro-batches of
    ``files_per_batch`` files and stops; run it again later to take the next
    arrivals.  Returns the stored raw match rows (the ``scrape_matches``
    columns); rejects are stored beside them.
    """
    stream = (
        spark.readStream.schema(PAGE_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(_write_batch(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_matches(store)


def stored_matches(store: TableStore) -> DataFrame:
    """Raw match rows written by the page stream so far."""
    if not store.exists(MATCHES):
        return P.scrape_matches(store.spark.createDataFrame([], PAGE_FILES))
    return store.read(MATCHES).select(*P.MATCH_COLUMNS)
