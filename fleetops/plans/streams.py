"""Streaming jobs run over a table as a stream (until all of it is read).

Each run gets a fresh output and checkpoint folder below the session's
checkpoint root; the result is the sink read back, which is what a
downstream consumer sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.operators import health as H
from fleetops.session import work_path
from fleetops.sinks.files import append_json_lines
from fleetops.sources.tables import read_table, stream_table
from fleetops.streaming import jobs as J


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened events of all namespaces, appended exactly once."""
    run = work_path(spark, "event-ingest")
    watch = stream_table(spark, tables, "watch_events")
    _run(J.event_ingest(watch, f"{run}/events", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/events")


def event_store_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Final state of the keyed event store after the whole watch stream."""
    run = work_path(spark, "event-store")
    watch = stream_table(spark, tables, "watch_events")
    _run(J.event_upsert(watch, run))
    return J.event_table(spark, run).current()


def event_latest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Last arrival of each event, followed by a stream that keeps it as state."""
    run = work_path(spark, "event-latest")
    _run(J.latest_events(stream_table(spark, tables, "watch_events"), f"{run}/changed", f"{run}/checkpoint"))
    return J.read_latest(spark, f"{run}/changed")


def build_tag_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Development tags assigned as builds stream in."""
    run = work_path(spark, "build-tags")
    builds = stream_table(spark, tables, "dev_builds")
    _run(J.build_tags(builds, f"{run}/tags", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/tags").select("project", "seq", "ts", "tag")


def probe_health_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Probe classification appended to a JSON-lines health log."""
    run = work_path(spark, "probe-health")
    probes = stream_table(spark, tables, "probes")
    _run(J.probe_health_log(probes, f"{run}/log", f"{run}/checkpoint"))
    schema = "host string, ts timestamp, date string, event string, status string, " \
             "message string, needs_restart boolean"
    return spark.read.schema(schema).option("timestampFormat", J.TS_FORMAT).json(f"{run}/log")


def stream_alert_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Notification outbox lines from probe errors."""
    run = work_path(spark, "alert-outbox")
    probes = stream_table(spark, tables, "probes")
    _run(J.alert_outbox(probes, f"{run}/outbox", f"{run}/checkpoint"))
    schema = "host string, ts timestamp, line_no int, text string"
    return spark.read.schema(schema).option("timestampFormat", J.TS_FORMAT).json(
        f"{run}/outbox")


def check_log_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append the fleet's check entries to a JSON-lines log and read them back."""
    path = f"{work_path(spark, 'check-log')}/log"
    append_json_lines(H.log_entries(read_table(spark, tables, "probes")), path)
    schema = "host string, date string, event string, status string, message string, " \
             "interface string"
    return spark.read.schema(schema).json(path)
