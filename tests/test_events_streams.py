"""Event watch records and the streaming jobs: stream results equal batch results."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetops.operators import events as E
from fleetops.operators import health as H
from fleetops.sources.tables import read_table, stream_table
from fleetops.streaming import jobs as J

WATCH = "seq bigint, type string, object string, received_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def ev(uid, ns="default", kind="Event", reason="Pulled", message="m", involved=True):
    o = {"kind": kind, "metadata": {"uid": uid, "namespace": ns,
                                    "creationTimestamp": "2024-01-02T03:04:05Z"},
         "reason": reason, "type": "Normal", "message": message}
    o["involvedObject"] = {"kind": "Pod", "name": "p"} if involved else None
    return json.dumps(o)


def test_flatten_filter_and_rejects(spark):
    rows = [(1, "ADDED", ev("u1", message="  padded\n"), T0),
            (2, "DELETED", ev("u1", involved=False, reason=None), T0),
            (2, "DELETED", ev("u1", involved=False, reason=None), T0),   # redelivered copy
            (3, "BOOKMARK", json.dumps({"kind": "Pod"}), T0),
            (4, "ADDED", "not json", T0),
            (5, "ADDED", ev(None, ns="kube-system"), T0)]
    watch = spark.createDataFrame(rows, WATCH)
    flat = sorted(tuple(r) for r in E.event_flatten(watch).collect())
    assert flat[0] == (1, "u1", 1704164645, "default", "Pod", "p", "Pulled", "Normal", "  padded\n")
    assert flat[1] == (2, "u1", 1704164645, "default", "", "", "", "Normal", "m")
    assert len(flat) == 4
    assert E.event_filter(watch, "kube-system").count() == 1
    latest = [tuple(r) for r in E.stream_latest(watch).collect()]
    assert latest == [("u1", 2, 1704164645, "default", "", "", "", "Normal", "m")]
    rejects = sorted(tuple(r) for r in E.ingest_rejects(watch).collect())
    assert rejects == [(3, "BOOKMARK", "not_event"), (4, "ADDED", "not_event"),
                       (5, "ADDED", "no_id")]


def split_table(spark, df, name, pieces, order):
    """Write ``df`` as ``pieces`` Parquet files of consecutive ``order`` ranges."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    target = f"{folder}/{name}.parquet"
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode(
            "append").parquet(target)
    return folder, target


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_event_store_stream_equals_batch_after_restart_and_replay(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    folder, target = split_table(spark, watch, "watch_events", 4, "seq")
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    hidden = [os.path.join(target, f) for f in files[2:]]
    for f in hidden:                       # only half the history exists at first
        os.rename(f, f + ".later")
    root = tempfile.mkdtemp(prefix="store-")
    ckpt = f"{root}/checkpoint"
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root, ckpt))
    for f in hidden:
        os.rename(f + ".later", f)
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root, ckpt))
    store = J.event_table(spark, root)
    expected = rows(E.store_rows(watch))
    assert rows(store.current()) == expected
    # Replaying an already committed batch changes nothing.
    store.append(E.store_rows(watch.limit(5)))
    assert rows(store.current()) == expected


def test_event_ingest_stream_appends_each_row_once(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    folder, _ = split_table(spark, watch, "watch_events", 3, "seq")
    out = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):                     # a rerun from the checkpoint adds nothing
        run(J.event_ingest(stream_table(spark, folder, "watch_events", 1), f"{out}/t",
                           f"{out}/c"))
    assert rows(spark.read.parquet(f"{out}/t")) == rows(E.event_flatten(watch))


def test_latest_events_equal_batch_after_a_restart(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    half = watch.agg(F.expr("median(seq)")).first()[0]
    folder = tempfile.mkdtemp(prefix="latest-")
    for part in (F.col("seq") <= half, F.col("seq") > half):
        watch.where(part).repartition(2).write.mode("append").parquet(f"{folder}/watch_events.parquet")
        run(J.latest_events(stream_table(spark, folder, "watch_events", 1), f"{folder}/out", f"{folder}/checkpoint"))
    assert rows(J.read_latest(spark, f"{folder}/out")) == rows(E.stream_latest(watch))


def test_probe_entries_and_alert_lines(spark):
    p = spark.createDataFrame(
        [("h1", T0, 200, None, "eno1"), ("h1", T0, 503, None, ""),
         ("h2", T0, None, "dial tcp: timeout\r\n\n  \nsecond", None)],
        "host string, ts timestamp, status_code int, error string, interface string")
    got = rows(H.probe_health(p).select("host", "status", "message", "needs_restart", "date"))
    assert got == [("h1", "ERR", "Network test failed with status code: 503", True,
                    "2024-01-01T00:00:00Z"),
                   ("h1", "OK", "Network reachable (status: 200)", False, "2024-01-01T00:00:00Z"),
                   ("h2", "ERR", "Network test failed: dial tcp: timeout\r\n\n  \nsecond", True,
                    "2024-01-01T00:00:00Z")]
    lines = rows(H.alert_lines(p).select("line_no", "text"))
    assert lines == [(1, "[h2] dial tcp: timeout"), (2, "[h2]   "), (3, "[h2] second")]
    logged = rows(H.log_entries(p).select("status", "interface"))
    assert logged == [("ERR", None), ("ERR", None), ("OK", "eno1")]
    restarts = rows(H.interface_restarts(p))
    assert restarts == [("h1", dt.date(2024, 1, 1), 2, 1, 1), ("h2", dt.date(2024, 1, 1), 1, 1, 1)]


def test_rebuild_replaces_store_and_starts_a_fresh_checkpoint(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    folder, _ = split_table(spark, watch, "watch_events", 2, "seq")
    root = tempfile.mkdtemp(prefix="rebuild-")
    store = J.event_table(spark, root)
    first = store.checkpoint_path()
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root))
    expected = rows(E.store_rows(watch))
    store.replace(E.store_rows(watch))
    assert rows(store.current()) == expected
    assert store.checkpoint_path() != first
    # The stream resumes from a fresh checkpoint, reads the history again and
    # changes nothing, since the highest seq per id already won.
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root))
    assert rows(store.current()) == expected
    store.replace(E.store_rows(watch))
    assert rows(store.current()) == expected


def test_event_that_arrives_after_a_rebuild_is_stored(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    half = watch.agg(F.expr("median(seq)")).first()[0]
    root = tempfile.mkdtemp(prefix="later-")
    folder, _ = split_table(spark, watch.where(F.col("seq") <= half), "watch_events", 1, "seq")
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root))
    J.event_table(spark, root).replace(E.store_rows(watch.where(F.col("seq") <= half)))
    folder, _ = split_table(spark, watch.where(F.col("seq") > half), "watch_events", 1, "seq")
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root))
    assert rows(J.event_table(spark, root).current()) == rows(E.store_rows(watch))


def test_rewriting_the_event_table_changes_nothing(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    root = tempfile.mkdtemp(prefix="rewrite-")
    store = J.event_table(spark, root)
    assert store.current().count() == 0
    for i, piece in enumerate(watch.randomSplit([1.0] * 3, seed=3)):
        store.append(E.store_rows(piece))
        store.append(E.store_rows(piece))
        if i == 1:
            store.rewrite()
    expected = rows(E.store_rows(watch))
    assert rows(store.current()) == expected
    # What a rewrite left behind when it was cut short is not read, and the next one takes its place.
    os.makedirs(f"{root}/store/rows/0-3")
    assert rows(store.current()) == expected
    store.rewrite()
    assert rows(store.current()) == expected


def test_upsert_records_rejects_once_per_batch(spark, small_tables):
    watch = read_table(spark, small_tables, "watch_events")
    folder, _ = split_table(spark, watch, "watch_events", 2, "seq")
    root = tempfile.mkdtemp(prefix="rejects-")
    run(J.event_upsert(stream_table(spark, folder, "watch_events", 1), root))
    got = spark.read.parquet(f"{root}/rejects/stream").select("seq", "type", "reason")
    assert rows(got) == rows(E.ingest_rejects(watch))


def test_probe_flapping_counts_changes_in_order(spark):
    t = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    p = spark.createDataFrame(
        [("h", t[0], 200, None, None), ("h", t[1], 503, None, None), ("h", t[1], 503, None, None),
         ("h", t[2], None, "x", None), ("h", t[3], 200, None, None), ("h", t[4], 200, None, None),
         ("g", t[5], 200, None, None), ("h", dt.datetime(2024, 1, 2, 0), 503, None, None)],
        "host string, ts timestamp, status_code int, error string, interface string")
    got = rows(H.probe_flapping(p))
    assert got == [("g", dt.date(2024, 1, 1), 1, 0, 0), ("h", dt.date(2024, 1, 1), 6, 2, 3),
                   ("h", dt.date(2024, 1, 2), 1, 0, 1)]
    assert rows(H.probe_flapping(p, min_changes=1).select("host")) == [("h",)]


def test_event_reasons_count_each_event_at_its_last_arrival(spark):
    def warn(uid, reason, ns="default"):
        o = json.loads(ev(uid, ns=ns, reason=reason))
        o["type"] = "Warning"
        return json.dumps(o)

    rows = [(1, "ADDED", ev("u1", reason="Pulled"), T0),
            (2, "MODIFIED", warn("u1", "BackOff"), T0),        # u1 ends as a warning
            (3, "ADDED", ev("u2", reason="Pulled"), T0),
            (4, "ADDED", ev("u3", reason="Pulled", ns="kube-system"), T0),
            (5, "ADDED", json.dumps({"kind": "Pod"}), T0), (6, "ADDED", ev(None), T0)]
    got = sorted(tuple(r) for r in E.event_reasons(
        spark.createDataFrame(rows, WATCH)).collect())
    assert got == [("default", "Pod", "BackOff", 1, 1, 1704164645),
                   ("default", "Pod", "Pulled", 1, 0, 1704164645),
                   ("kube-system", "Pod", "Pulled", 1, 0, 1704164645)]
