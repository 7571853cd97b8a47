"""Consume a change stream with ``foreachBatch`` and upsert every micro-batch.

The stream's checkpoint records which topic files were consumed, so a run
resumes where the last one ended.  ``foreachBatch`` delivers at least once;
the upsert's commit log (keyed by checkpoint and batch id) and the merge rule
make a replayed batch change nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.plans.files import list_names, read_text
from lakesync.plans.lake import LakeTable, upsert


@dataclass
class StreamRun:
    checkpoint: str
    batches: int = 0
    records: int = 0
    upserts: list = field(default_factory=list)


# Turns one micro-batch into (change rows in lake shape, rows to set aside or None).
BatchDecoder = Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]


def run_upsert_stream(table: LakeTable, stream: DataFrame, decode_batch: BatchDecoder, checkpoint: str,
                      quarantine: str | None = None, evolve: bool = False, interval: str | None = None,
                      timeout_s: float | None = None) -> StreamRun:
    """Run the stream until it has consumed everything available, then stop.

    Without ``interval`` the trigger is ``availableNow`` (one catch-up run that
    exits); with it, batches start every ``interval`` until caught up, for
    near real-time sync.
    """
    run = StreamRun(checkpoint=checkpoint)
    tag = checkpoint.rstrip("/").rsplit("/", 1)[-1]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            n = batch.count()
            run.batches += 1
            run.records += n
            if n == 0:
                return
            changes, rejected = decode_batch(batch)
            if rejected is not None and quarantine is not None:
                rejected.write.mode("overwrite").parquet(f"{quarantine}/stream={tag}/batch={batch_id}")
            run.upserts.append(upsert(spark, table, changes, batch_id=batch_id + 1,
                                      commit_id=f"{tag}-{batch_id}", evolve=evolve))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if interval is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    else:
        query = writer.trigger(processingTime=interval).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    # Batches ran in the stream's own session; drop this session's cached file
    # listing of the rewritten partitions.
    stream.sparkSession.catalog.refreshTable(table.name)
    return run


def plain_path(path: Column) -> Column:
    """A file's address without an empty host, which some parts of Spark write and others leave out."""
    return F.replace(path, F.lit(":///"), F.lit(":/"))


def consumed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The topic files whose records a stream has taken, as ``file``, with ``consumed`` true, from its checkpoint.

    The checkpoint lists the files of every batch; those of a batch that has not been committed don't count.
    """
    done = [int(n) for n in list_names(spark, f"{checkpoint}/commits") if n.isdigit()]
    if not done:
        return spark.createDataFrame([], "file string, consumed boolean")
    last = json.loads(read_text(spark, f"{checkpoint}/offsets/{max(done)}").strip().splitlines()[-1])["logOffset"]
    entries = spark.read.text(f"{checkpoint}/sources/0").select(F.from_json("value", "path string, batchId bigint").alias("e"))
    return entries.where(F.col("e.batchId") <= last).select(plain_path(F.col("e.path")).alias("file")).distinct().withColumn("consumed", F.lit(True))
