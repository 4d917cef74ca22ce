"""Object-store usage jobs: scoped listings, bucket totals and the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.operators import storage as S
from fleetops.session import work_path
from fleetops.sinks.objects import copy_objects
from fleetops.sinks.tables import write_table
from fleetops.sources.tables import read_table

# The shared backup bucket the standard single-bucket reports look at.
REPORT_BUCKET = "bk-backups-main"
# Key prefix of the standard prefix filter: backups of hosts node-00010 to node-00019.
REPORT_PREFIX = "node-0001"
# Buckets of the standard inventory scan.
SCAN_BUCKETS = ["bk-backups-main", "bk-00-orders-0000", "bk-00-billing-0001"]
# Run time stamped into the standard backup-copy and upload names.
NAMING_AS_OF = dt.datetime(2024, 11, 4, 9, 30, 15, tzinfo=dt.timezone.utc)


def prefix_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Objects of the report bucket under the report prefix."""
    return S.prefix_filter(read_table(spark, tables, "objects"), REPORT_BUCKET, REPORT_PREFIX)


def object_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Inventory rows of the scan buckets under the report prefix."""
    return S.object_scan(read_table(spark, tables, "objects"), SCAN_BUCKETS, REPORT_PREFIX[:5])


def bucket_size(spark: SparkSession, tables: str) -> DataFrame:
    """Count and bytes of the whole report bucket."""
    return S.bucket_size(read_table(spark, tables, "objects"), REPORT_BUCKET)


def bucket_usage_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Count and bytes of every listable catalogued bucket with a grand total."""
    return S.bucket_usage_rollup(read_table(spark, tables, "objects"),
                                 read_table(spark, tables, "bucket_catalog"))


def object_listing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Readable listing of the whole report bucket in key order."""
    return S.object_listing_report(read_table(spark, tables, "objects"), REPORT_BUCKET)


def storage_class_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Objects and bytes per bucket and storage class."""
    return S.storage_class_usage(read_table(spark, tables, "objects"))


def storage_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Objects and bytes that each bucket gained per month."""
    return S.storage_growth(read_table(spark, tables, "objects"))


def catalog_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Buckets and failed listings per account."""
    return S.catalog_scan(read_table(spark, tables, "bucket_catalog"))


def backup_names(spark: SparkSession, tables: str, store: str | None = None,
                 dest: str | None = None) -> DataFrame:
    """Backup copy names of the report bucket's keys, stored; copies made when a store is given.

    With ``store`` (a folder holding ``<bucket>/<key>`` objects) and ``dest``,
    each key is copied to ``dest/<its folder>/<backup name>`` and the copy
    statuses are stored next to the names.
    """
    names = S.backup_names(read_table(spark, tables, "objects"), REPORT_BUCKET, NAMING_AS_OF)
    run = work_path(spark, "backup-names")
    stored = write_table(names, f"{run}/names")
    if store is not None:
        folder = S.folder_prefix(F.col("key"))
        plan = stored.select("bucket", "key", F.concat(folder, F.col("backup_name"))
                             .alias("dest_key"), F.lit("copy").alias("status"))
        write_table(copy_objects(plan, store, dest or f"{run}/copies"), f"{run}/copied")
    return stored


def upload_names(spark: SparkSession, tables: str) -> DataFrame:
    """Upload storage names of the report bucket's keys."""
    return S.upload_names(read_table(spark, tables, "objects"), REPORT_BUCKET, NAMING_AS_OF)


def object_copy(spark: SparkSession, tables: str, store: str | None = None,
                dest: str | None = None) -> DataFrame:
    """Flat copy of the report bucket: stored plan, then the copy when a store is given.

    Returns the plan (bucket, key, dest_key, status); the per-object copy
    statuses are stored beside it, so a rerun reads the same results.
    """
    plan = S.copy_plan(read_table(spark, tables, "objects"), REPORT_BUCKET)
    run = work_path(spark, "object-copy")
    stored = write_table(plan, f"{run}/plan")
    if store is not None:
        write_table(copy_objects(stored, store, dest or f"{run}/dest"), f"{run}/copied")
    return stored


def readable_size_sql(n: str, with_bytes: bool = False) -> str:
    """DuckDB text of the readable size of integer column ``n`` (exact, half to even)."""
    e = (f"(CASE WHEN {n} >= 1152921504606846976 THEN 6 WHEN {n} >= 1125899906842624 THEN 5 "
         f"WHEN {n} >= 1099511627776 THEN 4 WHEN {n} >= 1073741824 THEN 3 "
         f"WHEN {n} >= 1048576 THEN 2 ELSE 1 END)")
    d = f"(CAST(1 AS HUGEINT) << (10 * {e}))"
    num = f"(CAST({n} AS HUGEINT) * 100)"
    q = f"({num} // {d})"
    r = f"({num} % {d})"
    h = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    unit = f"(['KB','MB','GB','TB','PB','EB'])[{e}]"
    big = f"CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || ' ' || {unit}"
    if with_bytes:
        big = f"{big} || ' (' || CAST({n} AS VARCHAR) || ' bytes)'"
    return f"(CASE WHEN {n} IS NULL THEN NULL WHEN {n} < 1024 THEN CAST({n} AS VARCHAR) || ' B' ELSE {big} END)"


PREFIX_FILTER_SQL = f"""
SELECT bucket, key, size, last_modified, etag, storage_class FROM objects
WHERE bucket = '{REPORT_BUCKET}' AND starts_with(key, '{REPORT_PREFIX}')
"""

OBJECT_SCAN_SQL = f"""
SELECT bucket, key, size, last_modified FROM objects
WHERE bucket IN ({", ".join(f"'{b}'" for b in SCAN_BUCKETS)}) AND starts_with(key, '{REPORT_PREFIX[:5]}')
"""

BUCKET_SIZE_SQL = f"""
WITH t AS (SELECT count(*) AS objects, CAST(coalesce(sum(coalesce(size, 0)), 0) AS BIGINT) AS bytes
           FROM objects WHERE bucket = '{REPORT_BUCKET}')
SELECT '{REPORT_BUCKET}' AS bucket, objects, bytes, {readable_size_sql("bytes", True)} AS size_text FROM t
"""

BUCKET_USAGE_ROLLUP_SQL = f"""
WITH usage AS (SELECT bucket, count(*) AS objects, sum(coalesce(size, 0)) AS bytes
               FROM objects GROUP BY bucket),
per AS (SELECT c.bucket, CAST(coalesce(u.objects, 0) AS BIGINT) AS objects,
               CAST(coalesce(u.bytes, 0) AS BIGINT) AS bytes
        FROM bucket_catalog c LEFT JOIN usage u ON c.bucket = u.bucket WHERE c.error IS NULL),
rows AS (SELECT bucket, false AS is_total, objects, bytes FROM per
         UNION ALL
         SELECT NULL, true, CAST(sum(objects) AS BIGINT), CAST(sum(bytes) AS BIGINT) FROM per
         HAVING count(*) > 0)
SELECT bucket, is_total, objects, bytes, {readable_size_sql("bytes", True)} AS size_text FROM rows
"""

OBJECT_LISTING_REPORT_SQL = f"""
SELECT bucket, key, coalesce({readable_size_sql("size")}, '') AS size_text,
       coalesce(strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' UTC', '') AS modified
FROM objects WHERE bucket = '{REPORT_BUCKET}'
"""

CATALOG_SCAN_SQL = """
SELECT account, count(*) AS buckets, count(error) AS failed, list_sort(list(bucket)) AS names
FROM bucket_catalog GROUP BY account
"""

_BASE = "regexp_extract(key, '[^/]*$')"

OBJECT_COPY_SQL = f"""
WITH k AS (SELECT DISTINCT bucket, key FROM objects WHERE bucket = '{REPORT_BUCKET}'),
n AS (SELECT bucket, key, {_BASE} AS dest_key FROM k)
SELECT bucket, key, dest_key,
       CASE WHEN count(*) OVER (PARTITION BY dest_key) > 1 THEN 'collision' ELSE 'copy' END AS status
FROM n
"""

STORAGE_CLASS_USAGE_SQL = f"""
WITH t AS (SELECT bucket, storage_class, count(*) AS objects,
                  CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
           FROM objects GROUP BY bucket, storage_class)
SELECT bucket, storage_class, objects, bytes, {readable_size_sql("bytes", True)} AS size_text FROM t
"""

STORAGE_GROWTH_SQL = """
WITH o AS (SELECT bucket, key, last_modified, size,
                  row_number() OVER (PARTITION BY bucket, key ORDER BY last_modified DESC NULLS LAST, size DESC NULLS LAST) AS n
           FROM objects),
m AS (SELECT bucket, CAST(date_trunc('month', last_modified AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS added_objects,
             CAST(sum(coalesce(size, 0)) AS BIGINT) AS added_bytes FROM o WHERE n = 1 GROUP BY 1, 2)
SELECT *, CAST(sum(added_objects) OVER w AS BIGINT) AS total_objects, CAST(sum(added_bytes) OVER w AS BIGINT) AS total_bytes
FROM m WINDOW w AS (PARTITION BY bucket ORDER BY month NULLS FIRST)
"""
