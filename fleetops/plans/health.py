"""Fleet health jobs over connectivity probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.operators import health as H
from fleetops.sources.tables import read_table


def interface_restarts(spark: SparkSession, tables: str) -> DataFrame:
    """Checks, failures and restarts per host and day."""
    return H.interface_restarts(read_table(spark, tables, "probes"))


def probe_flapping(spark: SparkSession, tables: str) -> DataFrame:
    """Status changes between OK and ERR per host and day, in check order."""
    return H.probe_flapping(read_table(spark, tables, "probes"))


def probe_outages(spark: SparkSession, tables: str) -> DataFrame:
    """When each host was unreachable."""
    return H.probe_outages(read_table(spark, tables, "probes"))


def availability_report(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each month that each host was reachable."""
    return H.availability(read_table(spark, tables, "probes"))


_ENTRY = """
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS date, 'network_check' AS event,
       CASE WHEN status_code = 200 THEN 'OK' ELSE 'ERR' END AS status,
       CASE WHEN status_code = 200 THEN 'Network reachable (status: 200)'
            WHEN status_code IS NOT NULL THEN 'Network test failed with status code: ' || status_code
            ELSE 'Network test failed: ' || coalesce(error, '') END AS message"""

PROBE_HEALTH_SQL = f"""
SELECT host, ts, {_ENTRY}, status_code IS DISTINCT FROM 200 AS needs_restart FROM probes
"""

CHECK_LOG_SQL = f"""
SELECT host, date, event, status, nullif(message, '') AS message, nullif(interface, '') AS interface
FROM (SELECT host, interface, {_ENTRY} FROM probes)
"""

INTERFACE_RESTARTS_SQL = """
SELECT host, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS checks,
       count(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS restarts
FROM probes GROUP BY 1, 2
"""

ALERT_LINES_SQL = """
WITH e AS (SELECT host, ts,
                  list_filter(list_transform(string_split(error, chr(10)),
                                             lambda l: regexp_replace(l, '\\r$', '')),
                              lambda l: l <> '') AS lines
           FROM probes WHERE error IS NOT NULL),
c AS (SELECT host, ts, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM e)
SELECT host, ts, CAST(line_no AS INTEGER) AS line_no, '[' || host || '] ' || line AS text FROM c
"""

PROBE_FLAPPING_SQL = """
WITH r AS (SELECT host, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
                  CASE WHEN status_code = 200 THEN 'OK' ELSE 'ERR' END AS status FROM probes),
c AS (SELECT *, coalesce(lag(status) OVER (PARTITION BY host, day ORDER BY ts, status) <> status,
                         false) AS changed FROM r)
SELECT host, day, count(*) AS checks, count(*) FILTER (WHERE changed) AS changes,
       count(*) FILTER (WHERE status = 'ERR') AS failures
FROM c GROUP BY host, day
"""

_OUTAGES = """
m AS (SELECT host, ts, bool_or(status_code IS DISTINCT FROM 200) AS failed FROM probes GROUP BY host, ts),
n AS (SELECT *, lead(ts) OVER w AS after, failed AND NOT coalesce(lag(failed) OVER w, false) AS starts FROM m WINDOW w AS (PARTITION BY host ORDER BY ts)),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY host ORDER BY ts) AS run FROM n),
o AS (SELECT host, min(ts) AS started, max(ts) AS last_failed, arg_max(coalesce(after, 'infinity'), ts) AS ended, count(*) AS failures
      FROM r WHERE failed GROUP BY host, run)"""

PROBE_OUTAGES_SQL = f"""
WITH {_OUTAGES}
SELECT host, started, last_failed, nullif(ended, 'infinity') AS ended, failures,
       (epoch_us(nullif(ended, 'infinity')) - epoch_us(started)) // 1000000 AS seconds FROM o
"""

AVAILABILITY_SQL = f"""
WITH {_OUTAGES},
c AS (SELECT host, failed, ts AT TIME ZONE 'UTC' AS a, after AT TIME ZONE 'UTC' AS b,
             unnest(generate_series(date_trunc('month', ts AT TIME ZONE 'UTC'), after AT TIME ZONE 'UTC', INTERVAL 1 MONTH)) AS month
      FROM n WHERE after IS NOT NULL),
l AS (SELECT host, failed, month, epoch_us(least(b, month + INTERVAL 1 MONTH)) - epoch_us(greatest(a, month)) AS us FROM c),
s AS (SELECT host, month, sum(us) AS seen, coalesce(sum(us) FILTER (WHERE failed), 0) AS down FROM l WHERE us > 0 GROUP BY 1, 2),
b AS (SELECT host, date_trunc('month', started AT TIME ZONE 'UTC') AS month, count(*) AS outages FROM o GROUP BY 1, 2)
SELECT host, CAST(month AS DATE) AS month, CAST(seen // 1000000 AS BIGINT) AS observed_seconds, CAST(down // 1000000 AS BIGINT) AS down_seconds,
       CAST(seen - down AS DOUBLE) / CAST(seen AS DOUBLE) AS availability, coalesce(outages, 0) AS outages
FROM s LEFT JOIN b USING (host, month)
"""
