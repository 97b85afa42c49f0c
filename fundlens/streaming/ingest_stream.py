"""Load holdings files as they land, with Structured Streaming.

Landed file records (``file_id, path, landed_at, body``) arrive as
Parquet files in a landing folder.  A file-source stream picks them up
in arrival order and each micro-batch runs the daily load
(:func:`fundlens.plans.ingest.load_holdings`) inside ``foreachBatch``:

* progress lives in the stream checkpoint, so a stopped stream restarts
  where it left off;
* a micro-batch replayed after a failure appends nothing, because the
  load only appends keys the snapshot does not have yet; it records its
  rejected files and loaded dates again, which readers tolerate;
* an empty CSV file gives the stream no record, so each micro-batch compares the
  landing folder with the files rejected so far, and rejects it too;
* processed landing files can be moved to an archive folder;
* the earliest landed file wins a key: within a micro-batch by landing
  time, and across micro-batches because the file source takes landing
  files in modification-time order and earlier keys are then stored.  A
  landing file should therefore hold records of one landing period, and
  ``max_files_per_trigger`` should only split periods, not reorder them.

No streaming state is kept: the snapshot table itself is the state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlens.plans.ingest import HoldingsStore, load_holdings
from fundlens.schemas import HOLDING_FILES
from fundlens.sources.landing import empty_file_records, stream_landed_files


def start_incremental_ingest(spark: SparkSession, landing_dir: str, store: HoldingsStore,
                             securities, ignore, checkpoint_dir: str,
                             archive_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True,
                             raw_csv: bool = False) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once caught up.

    ``landing_dir`` holds Parquet files of landed file records, or, with
    ``raw_csv``, the landed CSV files themselves (``dt=YYYY-MM-DD/<id>.csv``).
    """
    if raw_csv:
        landed = stream_landed_files(spark, landing_dir, max_files_per_trigger, archive_dir)
    else:
        reader = spark.readStream.schema(HOLDING_FILES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if archive_dir:
            reader = (reader.option("cleanSource", "archive")
                      .option("sourceArchiveDir", archive_dir))
        landed = reader.parquet(landing_dir)

    def load_batch(batch, batch_id: int) -> None:
        if raw_csv:
            rejected = store.rejected_files(spark).select("file_id")
            batch = batch.unionByName(
                empty_file_records(spark, landing_dir).join(rejected, "file_id", "left_anti"))
        load_holdings(spark, store, batch, securities, ignore, batch=f"{batch_id:08d}")

    writer = (landed.writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_incremental_ingest(spark: SparkSession, landing_dir: str, store: HoldingsStore,
                           securities, ignore, checkpoint_dir: str,
                           archive_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           raw_csv: bool = False) -> None:
    """Process everything landed so far, then return."""
    query = start_incremental_ingest(spark, landing_dir, store, securities, ignore,
                                     checkpoint_dir, archive_dir, max_files_per_trigger,
                                     raw_csv=raw_csv)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
