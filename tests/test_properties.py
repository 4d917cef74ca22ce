"""Laws that hold on the regular tables: totals add up, layout of the input changes nothing."""

import datetime as dt
import tempfile

import pytest
from fleetops.operators import health as H
from fleetops.sources.tables import read_table, stream_table
from fleetops.streaming import jobs as J

AS_OF = dt.date(2024, 10, 31)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_probe_streams_equal_batch(spark, small_tables):
    probes = read_table(spark, small_tables, "probes")
    out = tempfile.mkdtemp(prefix="probe-stream-")
    for _ in range(2):           # a second run resumes from the checkpoint and adds nothing
        q = J.probe_health_log(stream_table(spark, small_tables, "probes"), f"{out}/log",
                               f"{out}/c1")
        q.awaitTermination()
        q = J.alert_outbox(stream_table(spark, small_tables, "probes"), f"{out}/outbox",
                           f"{out}/c2")
        q.awaitTermination()
    log = spark.read.schema("host string, ts timestamp, date string, event string, "
                            "status string, message string, needs_restart boolean").option(
        "timestampFormat", J.TS_FORMAT).json(f"{out}/log")
    assert rows(log) == rows(H.probe_health(probes))
    outbox = spark.read.schema("host string, ts timestamp, line_no int, text string").option(
        "timestampFormat", J.TS_FORMAT).json(f"{out}/outbox")
    assert rows(outbox) == rows(H.alert_lines(probes))
