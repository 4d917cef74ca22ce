"""Object-store analytics: scope filters, usage totals and readable listings.

Usage totals aggregate with Spark's partial (map-side) aggregation, so a
bucket holding a third of all objects still costs one small row per map
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.functions.sizes import readable_size, readable_size_with_bytes
from fleetops.functions.times import as_utc_datetime, utc_date, utc_format


def in_scope(bucket: str | None = None, prefix: str = "", buckets: Iterable[str] | None = None):
    """Predicate for objects of a bucket (or list of buckets) under a key prefix.

    Both tests are plain column predicates, so they reach the Parquet scan as
    ``EqualTo``/``In`` and ``StringStartsWith`` pushed filters.  Comparison is
    byte-exact and case-sensitive; an empty prefix matches every key.
    """
    cond = F.lit(True)
    if bucket is not None:
        cond = cond & (F.col("bucket") == F.lit(bucket))
    if buckets:
        cond = cond & F.col("bucket").isin(list(buckets))
    if prefix:
        cond = cond & F.col("key").startswith(prefix)
    return cond


def prefix_filter(objects: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Objects of one bucket whose key starts with a literal prefix; rows unchanged."""
    return objects.where(in_scope(bucket, prefix))


def object_scan(objects: DataFrame, buckets: Iterable[str] | None = None,
                prefix: str = "") -> DataFrame:
    """Inventory rows of a set of buckets (empty = all) under a prefix, as listed."""
    return (objects.where(in_scope(None, prefix, list(buckets or [])))
            .select("bucket", "key", "size", "last_modified"))


def bucket_size(objects: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Object count and byte total of one bucket under a prefix; always one row."""
    agg = (objects.where(in_scope(bucket, prefix))
           .agg(F.count(F.lit(1)).alias("objects"),
                F.coalesce(F.sum(F.coalesce("size", F.lit(0))), F.lit(0)).cast("long")
                .alias("bytes")))
    return agg.select(F.lit(bucket).alias("bucket"), "objects", "bytes",
                      readable_size_with_bytes(F.col("bytes")).alias("size_text"))


def bucket_usage_rollup(objects: DataFrame, catalog: DataFrame, prefix: str = "") -> DataFrame:
    """Count and bytes for every listable catalogued bucket, plus a total row.

    Objects are aggregated per bucket first (partial aggregation), and only
    that small per-bucket table meets the catalog.  Buckets whose listing
    failed and objects of uncatalogued buckets are left out of rows and
    total.  The total comes from ``rollup`` and is marked by ``grouping()``,
    so a bucket literally named like a total cannot be confused with it; an
    empty catalog gives no total row.
    """
    usage = (objects.where(in_scope(None, prefix))
             .groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("objects"),
                  F.sum(F.coalesce("size", F.lit(0))).alias("bytes")))
    listed = catalog.where(F.col("error").isNull()).select("bucket")
    per_bucket = (listed.join(usage, "bucket", "left")
                  .select("bucket",
                          F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
                          F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))
    rolled = (per_bucket.rollup("bucket")
              .agg(F.sum("objects").cast("long").alias("objects"),
                   F.sum("bytes").cast("long").alias("bytes"),
                   (F.grouping("bucket") == 1).alias("is_total")))
    return rolled.select("bucket", "is_total", "objects", "bytes",
                         readable_size_with_bytes(F.col("bytes")).alias("size_text"))


def object_listing_report(objects: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Key, readable size and UTC modified time of a bucket's objects, key order."""
    return (objects.where(in_scope(bucket, prefix))
            .select("bucket", "key",
                    F.coalesce(readable_size(F.col("size")), F.lit("")).alias("size_text"),
                    F.coalesce(utc_format(F.col("last_modified"), "yyyy-MM-dd HH:mm:ss 'UTC'"),
                               F.lit("")).alias("modified"))
            .orderBy("bucket", "key"))


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """Buckets listed per account, failed listings, and the sorted bucket names.

    The name list of one account is a single value; it is bounded by the
    number of buckets an account may own (the store caps it), not by data.
    """
    return (catalog.groupBy("account")
            .agg(F.count(F.lit(1)).alias("buckets"),
                 F.count("error").alias("failed"),
                 F.array_sort(F.collect_list("bucket")).alias("names")))


def base_name(key: Column) -> Column:
    """Part of a key after its last '/'; the whole key when it has none."""
    return F.substring_index(key, "/", -1)


def folder_prefix(key: Column) -> Column:
    """The key up to and including its last '/'; '' when it has none."""
    return F.substring(key, F.lit(1), F.length(key) - F.length(base_name(key)))


def _stable_hash(*cols: Column) -> Column:
    """A 64-bit hash of the values, the same on every run and executor."""
    return F.xxhash64(*cols)


def manifest_keys(objects: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Distinct ``(bucket, key)`` of one bucket under a prefix."""
    return objects.where(in_scope(bucket, prefix)).select("bucket", "key").distinct()


def backup_names(objects: DataFrame, bucket: str, as_of, prefix: str = "") -> DataFrame:
    """Backup copy name per key: ``<name>.<yyyy-MM-dd_HH-mm>_<abc>.backup``.

    The three letters come from a hash of (bucket, key, as_of), so a rerun or
    a retried task names every copy the same way.
    """
    when = as_utc_datetime(as_of)
    stamp = when.strftime("%Y-%m-%d_%H-%M")
    n = F.pmod(_stable_hash(F.col("bucket"), F.col("key"), F.lit(when.isoformat())),
               F.lit(26 ** 3))

    def letter(c: Column) -> Column:
        return F.char(F.lit(97) + c)

    letters = F.concat(letter(F.floor(n / 676) % 26), letter(F.floor(n / 26) % 26),
                       letter(n % 26))
    name = F.concat(base_name(F.col("key")), F.lit(f".{stamp}_"), letters, F.lit(".backup"))
    return manifest_keys(objects, bucket, prefix).select("bucket", "key",
                                                         name.alias("backup_name"))


def upload_names(objects: DataFrame, bucket: str, as_of, prefix: str = "") -> DataFrame:
    """Upload name per key: ``<epoch seconds>_<8 of [a-z0-9]>/<name>``, rerun-stable."""
    when = as_utc_datetime(as_of)
    epoch = int(when.timestamp() // 1)
    n = F.pmod(_stable_hash(F.col("bucket"), F.col("key"), F.lit(when.isoformat())),
               F.lit(36 ** 8))
    token = F.lpad(F.lower(F.conv(n.cast("string"), 10, 36)), 8, "0")
    name = F.concat(F.lit(f"{epoch}_"), token, F.lit("/"), base_name(F.col("key")))
    return manifest_keys(objects, bucket, prefix).select("bucket", "key",
                                                         name.alias("upload_name"))


def copy_plan(objects: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Flat copy plan: ``dest_key`` is the base name; shared names are collisions.

    Names are counted with a grouped aggregate (partial per task) and joined
    back on the name; a name shared by a third of all keys is a skewed join
    key that AQE splits, never a single sorted window.
    """
    keys = manifest_keys(objects, bucket, prefix).withColumn("dest_key", base_name(F.col("key")))
    shared = (keys.groupBy("dest_key").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("dest_key", F.lit(True).alias("_shared")))
    return (keys.join(shared, "dest_key", "left")
            .select("bucket", "key", "dest_key",
                    F.when(F.col("_shared"), F.lit("collision")).otherwise(F.lit("copy"))
                    .alias("status")))


def storage_class_usage(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Objects and bytes per bucket and storage class (null class kept as its own row).

    Partial aggregation per task, so a bucket or class holding a third of
    all objects costs one row per task before the shuffle.
    """
    return (objects.where(in_scope(None, prefix))
            .groupBy("bucket", "storage_class")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))
            .withColumn("size_text", readable_size_with_bytes(F.col("bytes"))))


def storage_growth(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Objects and bytes added per bucket and month, with running totals.

    A key that is listed several times counts once, as it was modified last
    (the larger size breaks ties).  Months are UTC calendar months; objects
    without a time count as older than all others.  The running totals are
    taken over one row per bucket and month, not over objects.
    """
    last = (objects.where(in_scope(None, prefix)).groupBy("bucket", "key")
            .agg(F.max(F.struct("last_modified", "size")).alias("o")))
    added = (last.groupBy("bucket", F.trunc(utc_date(F.col("o.last_modified")), "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("added_objects"), F.sum(F.coalesce("o.size", F.lit(0))).alias("added_bytes")))
    so_far = Window.partitionBy("bucket").orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, 0)
    return added.select("*", F.sum("added_objects").over(so_far).alias("total_objects"),
                        F.sum("added_bytes").over(so_far).alias("total_bytes"))
