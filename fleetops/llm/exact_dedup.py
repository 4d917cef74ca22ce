"""Exact de-duplication of documents by content hash, confirmed on the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.session import work_path
from fleetops.sinks.tables import write_table

BLANKS = r"[\x20\x09-\x0D]+"
SPREAD = 64  # a group's texts are compared in this many parts before the parts are


def normal_text(text: Column) -> Column:
    """The text that is compared: every run of blanks is one space, null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def content_key(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     key: Callable[[Column], Column] = content_key) -> DataFrame:
    """For every row: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts that are equal after ``normal_text`` form a group; the row with the
    smallest id stays.  Only ids and hashes are grouped, with partial
    aggregation, so a group of any size is never gathered.  Hash groups of
    several rows are then compared byte by byte: their smallest and largest
    text must be the same.  Groups that fail (hash collisions) are grouped
    again by their texts.

    Null and empty texts are equal to each other.  A row without an id belongs
    to its group but stays only if no row of the group has an id.  Rows that
    repeat an id share its result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = normal_text(F.col(text_col))
    rows = write_table(docs.select(F.col(id_col).alias("id"), text.alias("t")).select(
        "id", key(F.col("t")).alias("key"), F.unhex(F.sha2("t", 256)).alias("sha")),
        work_path(spark, "content-keys"))
    groups = rows.groupBy("key").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Stored, so that the joins below can split the key of a very large group.
    shared = write_table(groups.where("group_size > 1"), work_path(spark, "shared-keys"))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("t")).withColumn("key", key(F.col("t")))
    low_high = (texts.join(shared.select("key"), "key", "left_semi")
                .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
                .repartition("key", "part").groupBy("key", "part")
                .agg(F.min("t").alias("low"), F.max("t").alias("high"))
                .groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    collided = write_table(low_high.where("low <> high").select("key"), work_path(spark, "collisions"))
    found = rows.join(shared, "key", "left").select(
        "id", "key", "sha", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
    if not collided.isEmpty():
        again = texts.join(collided, "key", "left_semi")
        by_text = again.groupBy("key", "t").agg(F.min("id").alias("keep_id"),
                                                F.count(F.lit(1)).alias("group_size"))
        again = again.join(by_text, ["key", "t"]).select(
            "id", "key", F.unhex(F.sha2("t", 256)).alias("sha"), "keep_id", "group_size")
        found = found.join(collided, "key", "left_anti").select(again.columns).unionByName(again)
    return found.select(F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("sha")).alias("text_sha256"))
