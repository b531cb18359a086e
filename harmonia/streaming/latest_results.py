"""Keep the current version of every clinical result up to date from a stream of versions.

Versions may arrive in any order, including corrections long after newer
versions were seen.  Each micro-batch is reduced to its newest version per
result and written to its own folder keyed by the batch id, so a batch that
is replayed after a failure overwrites its own output instead of adding to
it; the checkpoint records which batches are done, so a restart resumes
after the last committed batch.  The current table is the newest version per
result across all batch folders; ``compact`` rewrites them into one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from harmonia.operators.versions import latest_record, newest_first
from harmonia.session import resumable_dir
from harmonia.sources.tables import locate_table

RESULT_COLUMNS = [
    "event_id", "person_id", "encntr_id", "event_cd", "result_val", "result_units", "result_status",
    "event_end_dt_tm", "updt_dt_tm", "fileid",
]
ORDER = ("updt_dt_tm", "fileid")


def newest_versions(df: DataFrame) -> DataFrame:
    return latest_record(df.select(*RESULT_COLUMNS), ["event_id"], newest_first(*ORDER))


def start_latest_results(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files under ``source`` into ``out_dir``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        # A table delivered as a single file: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    changes = os.path.join(out_dir, "changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest_versions(batch).write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version per result across every committed batch."""
    return newest_versions(spark.read.parquet(os.path.join(out_dir, "changes")))


def compact(spark: SparkSession, out_dir: str, target: str) -> DataFrame:
    """Write the current table to ``target`` (a fresh folder) and return it."""
    current_results(spark, out_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def latest_results_from_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the result feed until it is drained and return the current table.

    Progress and output stay in one folder per feed, so a run after a stop goes
    on after the last batch that was finished.
    """
    source = locate_table(root, "clinical_events")
    base = resumable_dir(spark, "latest-results", source)
    query = start_latest_results(spark, source, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return compact(spark, os.path.join(base, "out"), os.path.join(base, "table"))
