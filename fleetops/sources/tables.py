"""Declared schemas of the operational tables and a reader that never infers.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with
an explicit schema keeps the plan stable and lets Catalyst prune columns and
push filters into the scan.  A declared read alone turns a column missing
from the files into nulls, so :func:`check_schema` compares the declaration
with the files' own schema and raises on drift; run it when a table's
producer changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, T, B, BIN = (StringType(), LongType(), IntegerType(), TimestampType(),
                      BooleanType(), BinaryType())

SCHEMAS: dict[str, StructType] = {
    "objects": _schema(("bucket", S), ("key", S), ("size", L), ("last_modified", T),
                       ("etag", S), ("storage_class", S)),
    "bucket_catalog": _schema(("bucket", S), ("account", S), ("created", T), ("error", S)),
    "watch_events": _schema(("seq", L), ("type", S), ("object", S), ("received_at", T)),
    "chart_index": _schema(("repo", S), ("chart", S), ("version", S), ("app_version", S),
                           ("created", T), ("digest", S), ("urls", S)),
    "dev_builds": _schema(("project", S), ("seq", L), ("ts", T), ("branch", S)),
    "resource_groups": _schema(("subscription", S), ("group_name", S), ("location", S),
                               ("created", T)),
    "cloud_resources": _schema(("resource_id", L), ("subscription", S), ("group_name", S),
                               ("name", S), ("type", S)),
    "cleanup_scope": _schema(("subscription", S), ("group_name", S), ("rule", S)),
    "probes": _schema(("host", S), ("ts", T), ("status_code", I), ("error", S),
                      ("interface", S)),
    "auth_tokens": _schema(("token_id", L), ("expected_issuer", S), ("token", S),
                           ("seen_at", T)),
    "signed_tokens": _schema(("token_id", L), ("expected_issuer", S), ("token", S),
                             ("seen_at", T)),
    "issuer_keys": _schema(("issuer", S), ("kid", S), ("alg", S), ("n", S), ("e", S)),
    "path_entries": _schema(("root", S), ("parts", S), ("is_dir", B), ("size", L),
                            ("modified", T), ("content", BIN)),
    "access_log": _schema(("request_id", L), ("ts", T), ("path", S), ("status", I),
                          ("x_forwarded_for", S), ("x_real_ip", S), ("remote_addr", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Type changes a declared read absorbs without changing values.
SAFE_WIDENINGS = {("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"),
                  ("smallint", "int"), ("smallint", "bigint"), ("int", "bigint"),
                  ("float", "double")}


def check_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``ValueError`` when the stored table no longer fits its declaration.

    Every declared column must exist in the files with the same type or a
    widening in ``SAFE_WIDENINGS``; extra stored columns are allowed.  The
    stored schema comes from the Parquet footers, not from reading rows.
    """
    stored = {f.name: f.dataType.simpleString()
              for f in spark.read.parquet(table_path(folder, name)).schema.fields}
    problems = []
    for f in SCHEMAS[name].fields:
        want = f.dataType.simpleString()
        have = stored.get(f.name)
        if have is None:
            problems.append(f"{f.name}: missing")
        elif have != want and (have, want) not in SAFE_WIDENINGS:
            problems.append(f"{f.name}: stored {have}, declared {want}")
    if problems:
        raise ValueError(f"table {name} drifted from its declared schema: "
                         + "; ".join(problems))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


# Default bound on the new input of one micro-batch, so per-batch work (a
# keyed merge, one project's rows in a stateful step) stays bounded however
# much history is waiting.
MAX_BYTES_PER_TRIGGER = 1 << 30


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """The same table as a streaming source: each new Parquet file is new rows.

    A table stored as a folder of files is watched as that folder; a table
    stored as one file is watched through its parent folder with a file-name
    filter, since a file stream needs a directory.  A micro-batch takes at
    most ``max_files_per_trigger`` files when given, else files up to
    ``max_bytes_per_trigger`` bytes.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def read_bucket_dumps(spark: SparkSession, path: str) -> DataFrame:
    """The bucket catalogue from dumps of account lists, one JSON document a file.

    A dump is a list of accounts, each with its list of buckets:
    ``[{"account": ..., "buckets": [{"bucket": ..., "created": ..., "error": ...}]}]``.
    Accounts without buckets give no rows.
    """
    bucket = "struct<bucket:string,created:timestamp,error:string>"
    dumps = spark.read.schema(f"account string, buckets array<{bucket}>").option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return dumps.select("account", F.inline("buckets")).select(SCHEMAS["bucket_catalog"].fieldNames())
