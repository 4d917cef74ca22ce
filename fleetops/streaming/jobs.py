"""Streaming pipelines: each starts a query and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetops.operators import events as E
from fleetops.operators import health as H
from fleetops.streaming.event_table import EventTable
from fleetops.streaming.project_tags import ProjectTags


# JSON log timestamps keep microseconds.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, once: bool,
           options: dict | None = None) -> StreamingQuery:
    w = (df.writeStream.format(fmt).outputMode("append")
         .option("checkpointLocation", checkpoint).options(**(options or {})))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start(path)


def event_ingest(watch: DataFrame, path: str, checkpoint: str, namespace: str = "",
                 once: bool = True) -> StreamingQuery:
    """Append flattened events of a namespace to a Parquet table, exactly once."""
    return _start(E.event_flatten(watch, namespace), "parquet", path, checkpoint, once)


REWRITE_EVERY = 50  # batches


def event_table(spark: SparkSession, root: str) -> EventTable:
    """The keyed event store at ``root``: one row per event id, newest seq wins."""
    return EventTable(spark, f"{root}/store")


def event_upsert(watch: DataFrame, root: str, checkpoint: str | None = None,
                 namespace: str = "", once: bool = True,
                 stream: str = "stream") -> StreamingQuery:
    """Keep the keyed store at ``root`` current from the watch stream.

    Each micro-batch's skipped records go to ``root/rejects/<stream>``
    (one folder per run and batch id), then the batch is reduced to the last arrival
    per id (partial aggregation) and appended to the store (a replayed
    batch changes nothing), which is rewritten every ``REWRITE_EVERY`` batches.
    The checkpoint defaults to a folder of the store's that changes when it is
    rebuilt, so the stream then starts afresh.
    """
    spark = watch.sparkSession
    store = event_table(spark, root)
    folder = checkpoint or store.checkpoint_path()
    run = folder.rstrip("/").rsplit("/", 1)[-1]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Rejects go to one folder per batch, overwritten on a replay, so a
        # retried batch never records its rejects twice.
        (E.ingest_rejects(batch).write.mode("overwrite")
         .parquet(f"{root}/rejects/{stream}/run={run}/batch_id={batch_id}"))
        store.append(E.store_rows(batch, namespace))
        if batch_id % REWRITE_EVERY == REWRITE_EVERY - 1:
            store.rewrite()

    w = (watch.writeStream.foreachBatch(merge)
         .option("checkpointLocation", folder))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def build_tags(builds: DataFrame, path: str, checkpoint: str, once: bool = True
               ) -> StreamingQuery:
    """Tag builds as they arrive; each project's day and counter are kept from batch to batch."""
    w = (builds.writeStream.foreachBatch(ProjectTags(path, f"{checkpoint}-projects"))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_events(watch: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Follow each event's last arrival; after every batch the events that changed go to ``path``.

    The last arrivals are the query's state.  A batch has a folder of its own,
    so repeating it writes the same again; ``read_latest`` gives the result so far.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    w = (E.stream_latest(watch).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Each event as ``latest_events`` last wrote it."""
    return E.latest_per_id(spark.read.parquet(path))


def probe_health_log(probes: DataFrame, path: str, checkpoint: str, once: bool = True
                     ) -> StreamingQuery:
    """Classify probes and append their log entries as JSON lines."""
    return _start(H.probe_health(probes), "json", path, checkpoint, once,
                  {"timestampFormat": TS_FORMAT})


def alert_outbox(probes: DataFrame, path: str, checkpoint: str, once: bool = True
                 ) -> StreamingQuery:
    """Write '[host] line' notification lines of probe errors to an outbox."""
    return _start(H.alert_lines(probes), "json", path, checkpoint, once,
                  {"timestampFormat": TS_FORMAT})
