"""Stages of the corpus pipeline on rows that repeat an id or have none.  All texts are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"word{i}" for i in range(200)]
TEXT = " ".join(WORDS)
NEAR = TEXT + " end"
ITEM = "which of these twelve grey wolves has seen the far hills first"


def kept(stage, spark, rows, tables=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = stage(spark, docs, str(tables))
    assert got.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_one_copy_stays(spark):
    rows = [(7, TEXT), (7, TEXT), (None, TEXT), (7, "other"), (None, "alone"), (None, "alone")]
    assert kept(corpus_pipeline.drop_copies, spark, rows) == [(7, "other"), (7, TEXT), (None, "alone")]


def test_one_near_copy_stays(spark):
    rows = [(5, NEAR), (4, TEXT), (4, TEXT), (None, NEAR), (4, "other"), (None, "alone"), (None, None)]
    assert kept(corpus_pipeline.drop_near_copies, spark, rows) == [(4, "other"), (4, TEXT), (None, "alone"), (None, None)]


def test_every_row_with_a_benchmark_passage_goes(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(3, f"so {ITEM} then"), (3, "clean"), (None, ITEM), (None, "clean")]
    assert kept(corpus_pipeline.drop_benchmark_texts, spark, rows, tmp_path) == [(3, "clean"), (None, "clean")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small corpus: clean texts, insults, copies, near copies and a benchmark passage, in a table with a column ``row``."""
    draw, path = random.Random(5), tmp_path_factory.mktemp("corpus")
    clean = [" ".join(draw.choice(WORDS) for _ in range(30)) for _ in range(120)]
    texts = clean + [t + " you blockhead" for t in clean[:40]] + [clean[50], clean[50] + " end", f"so {ITEM} then", ""]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    rows.repartition(3).write.parquet(f"{path}/documents.parquet")
    rows.select("doc_id", F.col("text").contains("blockhead").cast("int").alias("toxic")).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), texts


def test_whole_run(spark, folder):
    """The insults, copies and the passage go; what is left decodes to its text."""
    path, texts = folder
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(got) == {*range(120), 163}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[i].encode()).hexdigest() for i, r in got.items())


def test_stages_keep_all_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns
        assert stage(spark, docs.limit(0), folder[0]).count() == 0
    assert corpus_pipeline.encode(spark, docs.limit(0), folder[0]).count() == 0
