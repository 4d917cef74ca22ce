"""Event watch jobs in batch form: filter, flatten, latest per id, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.operators import events as E
from fleetops.session import work_path
from fleetops.sources.tables import read_table
from fleetops.streaming import jobs as J

# Namespace of the standard single-namespace filter.
NAMESPACE = "kube-system"


def event_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Event records of the standard namespace."""
    return E.event_filter(read_table(spark, tables, "watch_events"), NAMESPACE)


def event_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Every event record flattened, all namespaces."""
    return E.event_flatten(read_table(spark, tables, "watch_events"))


def stream_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest flattened event per id, batch form."""
    return E.stream_latest(read_table(spark, tables, "watch_events"))


def event_ingest_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Watch records the store job skips, with the reason."""
    return E.ingest_rejects(read_table(spark, tables, "watch_events"))


def event_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Current events per namespace, involved kind and reason, all namespaces."""
    return E.event_reasons(read_table(spark, tables, "watch_events"))


def event_store_rebuild(spark: SparkSession, tables: str, root: str | None = None
                        ) -> DataFrame:
    """Rebuild the keyed event store from full watch history.

    The rebuilt rows replace the store at ``root`` (a new one by default).
    Readers see them once all are written, and a second run gives the same
    rows.  The upsert stream then starts from a fresh checkpoint.
    """
    store = J.event_table(spark, root or work_path(spark, "event-store"))
    store.replace(E.store_rows(read_table(spark, tables, "watch_events")))
    return store.current()


_EV = "json_extract_string(object, '$.{0}')"

FLATTENED_SQL = f"""
flat AS (
  SELECT seq,
         coalesce({_EV.format('metadata.uid')}, '') AS id,
         CAST(floor(epoch(CAST({_EV.format('metadata.creationTimestamp')} AS TIMESTAMPTZ))) AS BIGINT) AS timestamp,
         coalesce({_EV.format('metadata.namespace')}, '') AS namespace,
         coalesce({_EV.format('involvedObject.kind')}, '') AS kind,
         coalesce({_EV.format('involvedObject.name')}, '') AS name,
         coalesce({_EV.format('reason')}, '') AS reason,
         coalesce({_EV.format('type')}, '') AS type,
         coalesce({_EV.format('message')}, '') AS message
  FROM watch_events WHERE {_EV.format('kind')} = 'Event')"""

EVENT_FILTER_SQL = f"""
SELECT seq, type, object, received_at FROM watch_events
WHERE {_EV.format('kind')} = 'Event' AND {_EV.format('metadata.namespace')} = '{NAMESPACE}'
"""

EVENT_FLATTEN_SQL = f"WITH {FLATTENED_SQL} SELECT * FROM flat"

STREAM_LATEST_SQL = f"""
WITH {FLATTENED_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM flat WHERE id <> '')
SELECT id, seq, timestamp, namespace, kind, name, reason, type, message FROM ranked WHERE rn = 1
"""

EVENT_STORE_SQL = f"""
WITH {FLATTENED_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM flat WHERE id <> '')
SELECT id, timestamp, namespace, kind, name, reason, type, message, seq AS last_seq FROM ranked WHERE rn = 1
"""

EVENT_INGEST_REJECTS_SQL = f"""
SELECT seq, type,
       CASE WHEN {_EV.format('kind')} IS DISTINCT FROM 'Event' THEN 'not_event' ELSE 'no_id' END AS reason
FROM watch_events
WHERE {_EV.format('kind')} IS DISTINCT FROM 'Event' OR coalesce({_EV.format('metadata.uid')}, '') = ''
"""

EVENT_REASONS_SQL = f"""
WITH store AS ({EVENT_STORE_SQL})
SELECT namespace, kind, reason, count(*) AS events,
       count(*) FILTER (WHERE type = 'Warning') AS warnings, max(timestamp) AS last_created
FROM store GROUP BY namespace, kind, reason
"""


def event_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every event, which the keyed store overwrites."""
    return E.event_history(read_table(spark, tables, "watch_events"))


_STATE = "struct_pack(timestamp, namespace, kind, name, reason, type, message)"

EVENT_HISTORY_SQL = f"""
WITH {FLATTENED_SQL},
a AS (SELECT DISTINCT flat.*, received_at FROM flat JOIN (SELECT DISTINCT seq, received_at FROM watch_events) USING (seq) WHERE id <> ''),
c AS (SELECT *, lag({_STATE}) OVER (PARTITION BY id ORDER BY seq) IS DISTINCT FROM {_STATE} AS starts FROM a),
v AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY id ORDER BY seq) AS BIGINT) AS version FROM c),
g AS (SELECT id, version, min(seq) AS first_seq, count(*) AS arrivals, arg_min(received_at, seq) AS valid_from,
             timestamp, namespace, kind, name, reason, type, message
      FROM v GROUP BY id, version, timestamp, namespace, kind, name, reason, type, message)
SELECT id, version, first_seq, arrivals, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       timestamp, namespace, kind, name, reason, type, message
FROM g
"""
