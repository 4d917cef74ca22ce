"""Directory-tree source: every entry, hidden and empty ones included, and exact round trips."""

import os

import pytest
from pyspark.sql import functions as F
from fleetops.streaming.captures import capture_report, load_captures, read_captures
from fleetops.sources.tables import SCHEMAS, read_bucket_dumps, read_table


def walk(root):
    """Brute-force inventory of a local tree."""
    out = set()
    for dirpath, dirs, files in os.walk(root):
        rel = os.path.relpath(dirpath, root)
        for d in dirs:
            out.add(((d if rel == "." else f"{rel}/{d}"), True, None))
        for f in files:
            p = os.path.join(dirpath, f)
            with open(p, "rb") as h:
                out.add(((f if rel == "." else f"{rel}/{f}"), False, h.read()))
    return out


def test_schema_check_passes_and_catches_drift(spark, small_tables, tmp_path):
    from fleetops.sources.tables import SCHEMAS, check_schema

    for name in SCHEMAS:
        check_schema(spark, small_tables, name)
    probes = read_table(spark, small_tables, "probes")
    probes.drop("interface").write.parquet(str(tmp_path / "probes.parquet"))
    probes.withColumn("status_code", F.col("status_code").cast("string")).write.parquet(
        str(tmp_path / "x" / "probes.parquet"))
    with pytest.raises(ValueError, match="interface: missing"):
        check_schema(spark, str(tmp_path), "probes")
    with pytest.raises(ValueError, match="status_code: stored string"):
        check_schema(spark, str(tmp_path / "x"), "probes")


def test_account_lists_become_catalogue_rows(spark, tmp_path):
    (tmp_path / "one.json").write_text('[{"account": "a", "buckets": [{"bucket": "x", "created": "2024-01-01T00:00:00Z"},\n {"bucket": "y", "error": "denied"}]},\n'
                                       ' {"account": "b", "buckets": []}]')
    (tmp_path / "two.json").write_text('[{"account": "c", "buckets": [{"bucket": "z"}]}]')
    got = read_bucket_dumps(spark, str(tmp_path))
    assert got.schema == SCHEMAS["bucket_catalog"]
    assert sorted((r.account, r.bucket, r.error) for r in got.collect()) == [("a", "x", None), ("a", "y", "denied"), ("c", "z", None)]


def test_captures_load_once_and_keep_damaged_lines(spark, tmp_path):
    """Made-up lines, some cut short or followed by junk; the second half arrives after a stop."""
    event = '{"type":"ADDED","object":{"kind":"Event","metadata":{"uid":"%s"}}}'
    days = {"2024-01-01": [event % "u1", event % "u1", event % "", (event % "u2")[:-1], event % "u3" + "]", "", "5"],
            "2024-01-02": [event % "u1", '{"type":"BOOKMARK","object":null}']}
    for day, lines in days.items():
        (tmp_path / "in" / f"day={day}").mkdir(parents=True)
        (tmp_path / "in" / f"day={day}" / "a.txt").write_text("\n".join(lines) + "\n")
        load_captures(read_captures(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "c")).awaitTermination()
    got = sorted(tuple(map(str, r)) for r in capture_report(spark, str(tmp_path / "out")).collect())
    assert got == [("2024-01-01", "7", "3", "3", "1", "1"), ("2024-01-02", "2", "0", "1", "1", "1")]
    kept = spark.read.parquet(str(tmp_path / "out" / "damaged")).select("line").collect()
    assert sorted(r.line for r in kept) == sorted([(event % "u2")[:-1], event % "u3" + "]", ""])
