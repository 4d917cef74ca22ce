"""Object-store jobs: sizes, totals, names, copy plans and the copy/delete actions."""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from fleetops.functions.sizes import readable_size, readable_size_with_bytes
from fleetops.operators import storage as S

SCHEMA = "bucket string, key string, size bigint, last_modified timestamp"
CATALOG = "bucket string, account string, created timestamp, error string"


def test_readable_sizes(spark):
    sizes = [0, 1023, 1024, 1152, 1536, 1048575, 1048576, 1125899906842624, None]
    df = spark.createDataFrame([(s,) for s in sizes], "n bigint")
    got = [tuple(r) for r in df.select(readable_size(F.col("n")),
                                       readable_size_with_bytes(F.col("n"))).collect()]
    assert got == [("0 B", "0 B"), ("1023 B", "1023 B"), ("1.00 KB", "1.00 KB (1024 bytes)"),
                   ("1.12 KB", "1.12 KB (1152 bytes)"), ("1.50 KB", "1.50 KB (1536 bytes)"),
                   ("1024.00 KB", "1024.00 KB (1048575 bytes)"),
                   ("1.00 MB", "1.00 MB (1048576 bytes)"),
                   ("1.00 PB", "1.00 PB (1125899906842624 bytes)"), (None, None)]


def test_bucket_size_is_one_row_even_when_empty(spark):
    df = spark.createDataFrame([("a", "k", None, None), ("a", "k", 5, None)], SCHEMA)
    assert [tuple(r) for r in S.bucket_size(df, "a").collect()] == [("a", 2, 5, "5 B")]
    assert [tuple(r) for r in S.bucket_size(df, "zz", "p").collect()] == [("zz", 0, 0, "0 B")]


def test_rollup_skips_failed_and_uncatalogued_buckets(spark):
    objects = spark.createDataFrame([("a", "k1", 1024, None), ("a", "k2", None, None),
                                     ("bad", "k", 9, None), ("ghost", "k", 9, None)], SCHEMA)
    catalog = spark.createDataFrame([("a", "x", dt.datetime(2020, 1, 1), None),
                                     ("empty", "x", dt.datetime(2020, 1, 1), None),
                                     ("bad", "x", dt.datetime(2020, 1, 1), "denied")], CATALOG)
    got = sorted((tuple(r) for r in S.bucket_usage_rollup(objects, catalog).collect()),
                 key=repr)
    assert got == sorted([("a", False, 2, 1024, "1.00 KB (1024 bytes)"),
                          ("empty", False, 0, 0, "0 B"),
                          (None, True, 2, 1024, "1.00 KB (1024 bytes)")], key=repr)
    none = S.bucket_usage_rollup(objects, catalog.where("false"))
    assert none.count() == 0


def test_prefix_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("a", "Ab/x", 1, None), ("a", "ab/x", 1, None),
                                ("a", " ab", 1, None), ("a", "a.b", 1, None)], SCHEMA)
    assert [r["key"] for r in S.prefix_filter(df, "a", "ab").collect()] == ["ab/x"]
    assert S.prefix_filter(df, "a", "a.").count() == 1
    assert S.prefix_filter(df, "a", "").count() == 4


def test_backup_and_upload_name_laws(spark):
    as_of = dt.datetime(2024, 11, 4, 9, 30, 15, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("a", "x/db.sql", 1, None), ("a", "x/db.sql", 2, None),
                                ("a", "top", 1, None), ("a", "y/ü n.txt", 1, None)], SCHEMA)
    names = {r["key"]: r["backup_name"] for r in S.backup_names(df, "a", as_of).collect()}
    assert set(names) == {"x/db.sql", "top", "y/ü n.txt"}
    for key, name in names.items():
        base = key.rsplit("/", 1)[-1]
        assert re.fullmatch(re.escape(base) + r"\.2024-11-04_09-30_[a-z]{3}\.backup", name)
    again = {r["key"]: r["backup_name"] for r in S.backup_names(df, "a", as_of).collect()}
    assert again == names
    uploads = {r["key"]: r["upload_name"] for r in S.upload_names(df, "a", as_of).collect()}
    for key, name in uploads.items():
        assert re.fullmatch(r"1730712615_[a-z0-9]{8}/" + re.escape(key.rsplit("/", 1)[-1]), name)


def test_copy_plan_marks_collisions(spark):
    df = spark.createDataFrame([("a", "x/f.txt", 1, None), ("a", "y/f.txt", 1, None),
                                ("a", "y/F.txt", 1, None), ("a", "g", 1, None),
                                ("a", "g", 1, None)], SCHEMA)
    got = {r["key"]: (r["dest_key"], r["status"]) for r in S.copy_plan(df, "a").collect()}
    assert got == {"x/f.txt": ("f.txt", "collision"), "y/f.txt": ("f.txt", "collision"),
                   "y/F.txt": ("F.txt", "copy"), "g": ("g", "copy")}


def _store(files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="store-")
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    return root


def test_storage_class_usage_keeps_null_class_and_counts_null_sizes(spark):
    df = spark.createDataFrame([("a", "k1", 2048, None, "e", "STANDARD"),
                                ("a", "k2", None, None, "e", "STANDARD"),
                                ("a", "k3", 10, None, "e", None), ("b", "k", 1, None, "e", "GLACIER")],
                               "bucket string, key string, size bigint, last_modified timestamp, "
                               "etag string, storage_class string")
    got = sorted((tuple(r) for r in S.storage_class_usage(df).collect()), key=repr)
    assert got == sorted([("a", "STANDARD", 2, 2048, "2.00 KB (2048 bytes)"),
                          ("a", None, 1, 10, "10 B"), ("b", "GLACIER", 1, 1, "1 B")], key=repr)
