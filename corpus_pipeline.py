"""Cleaning a corpus for training: five stages from raw documents to token ids.

``run(spark, tables)`` reads ``documents`` in a folder of tables and applies
``STAGES`` in order.  Each stage takes all rows that the one before it kept and
is written as Parquet below ``spark.checkpoint.dir`` before the next one reads it.
All stages but the last return the columns of ``documents``.  Stages decide on
rows, not on ids, which may be missing or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm import bpe, decontamination, exact_dedup, jobs, near_dedup, toxicity
from fleetops.session import scratch, work_path
from fleetops.sinks.tables import write_table


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, and the name of its column.

    That is ``doc_id`` where all rows have one and none repeats.  Otherwise
    the rows are numbered and stored, so that their numbers stay the same.
    """
    key = "row"
    while key.lower() in map(str.lower, docs.columns):
        key += "_"
    unfit = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id is null or n > 1")
    if docs.schema["doc_id"].dataType.typeName() in ("long", "integer") and unfit.isEmpty():
        return docs.withColumn(key, F.col("doc_id").cast("long")), key
    return write_table(docs.withColumn(key, F.monotonically_increasing_id()), work_path(spark, "numbered")), key


def _one_each(spark: SparkSession, docs: DataFrame, find_groups: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Of each group the row with the smallest id; one without an id only if none has one.

    ``find_groups`` gives the ``group`` of every row number.  Only the numbers
    of rows that go are stored, and what finding them took is deleted.
    """
    rows, key = _numbered(spark, docs)
    path = work_path(spark, "dropped")
    with scratch(spark):
        groups = write_table(find_groups(rows, key).select(F.col(key).alias("n"), "group"), work_path(spark, "groups"))
        order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "n")
        # Stored, so that the join below can split a very large group.
        shared = write_table(groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("group"),
                             work_path(spark, "shared"))
        members = write_table(groups.join(shared, "group"), work_path(spark, "members"))
        ids = rows.select(F.col(key).alias("n"), "doc_id").join(members, "n")
        first = ids.groupBy("group").agg(F.min(order).alias("first")).select("first.n")
        dropped = write_table(members.select("n").join(first, "n", "left_anti").toDF(key), path)
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not toxic."""
    with scratch(spark):
        model = jobs.toxicity_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < jobs.TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_each(spark, docs, lambda rows, key: exact_dedup.exact_duplicates(rows, key).withColumnRenamed("keep_id", "group"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _one_each(spark, docs, lambda rows, key: near_dedup.near_duplicates(rows, key).withColumnRenamed("component_id", "group"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the documents that are left, and the digest of the text that they decode to."""
    definition = bpe.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER}")
    with scratch(spark):  # the table of frequent words is shared with the tasks by then
        tokens = bpe.encode_documents(docs, definition)
    return tokens.withColumn("decoded_sha256", F.sha2(bpe.decode_ids(F.col("ids"), definition), 256))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables), work_path(spark, name.replace(" ", "-")))
    return docs
