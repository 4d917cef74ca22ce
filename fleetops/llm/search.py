"""Ranking documents for queries through stages that each own some of the terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetops.llm.words import buckets, byte_kinds, contained, hash_set, split_texts
from fleetops.session import scratch, work_path
from fleetops.sinks.tables import write_table

TOP = 10
# A stage owns the terms that occur in at most this share of all documents, and in more than the stage before allows.
# Rare terms come first: they tell most and leave few documents to carry on.
OWNERS = (0.005, 0.05, 1.0)
BLOCK_DOCUMENTS = 20_000  # whose scores a task holds at a time
PART_ITEMS = 500          # for which it does so

# Terms are runs of 0-9, a-z and everything outside ASCII, after lower-casing A-Z.
_KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))
_TEXTS = 1024  # that are split at a time
_NO_ID = (1 << 63) - 1
_MOST = 1_000_000  # no occurrence adds more than a term's weight times this


def _counter(known: np.ndarray | None):
    """For each row the number of its terms, and how often each term of the set ``known`` occurs (all terms for None)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for at in range(0, len(large), _TEXTS):
                batch = large.slice(at, _TEXTS)
                split = split_texts(batch.column("text"), _KINDS)
                n = np.bincount(split.text, minlength=len(batch))
                codes, text, size = split.codes.astype(np.int64), split.text, max(1, len(split.words.dictionary))
                if known is not None:
                    wanted = contained(known, buckets(split.hashes()))
                    codes, text = codes[wanted], text[wanted]
                found, times = np.unique(text * size + codes, return_counts=True)
                ends = np.searchsorted(found, np.arange(len(batch) + 1) * size).astype(np.int32)
                terms = pa.StructArray.from_arrays([split.words.dictionary.take(pa.array(found % size)), pa.array(times)], ["term", "tf"])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), terms)],
                                                 ["id", "n", "terms"])
    return count


def _term_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(buckets(split_texts(batch.column("text"), _KINDS).hashes())))], ["bucket"])


_BUNDLE = ("part long, block long, item long, terms array<struct<stage:int,term:long,weight:long,times:long>>, "
           "rows array<long>, docs array<long>, scores array<long>")
_LONGS = pa.list_(pa.int64())
_BUNDLES = pa.schema({
    "part": pa.int64(), "block": pa.int64(), "item": pa.int64(),
    "terms": pa.list_(pa.struct({"stage": pa.int32(), "term": pa.int64(), "weight": pa.int64(), "times": pa.int64()})),
    "rows": _LONGS, "docs": _LONGS, "scores": _LONGS})


def _stage(stage: int, top: int):
    """Add the stage's postings of one block of documents to the scores that its items carry."""
    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        owned = postings.sort_by("term")
        term, row, doc, gain = (owned[c].to_numpy() for c in ("term", "row", "doc", "gain"))
        starts = dict(zip(*map(np.ndarray.tolist, np.unique(term, return_index=True))))
        ends = dict(zip(starts, [*list(starts.values())[1:], len(term)]))
        items = bundles.to_pylist()
        rows, first = np.unique(np.concatenate([row, *[np.array(b["rows"], np.int64) for b in items]]), return_index=True)
        docs = np.concatenate([doc, *[np.array(b["docs"], np.int64) for b in items]])[first]
        place = np.searchsorted(rows, row)
        for bundle in items:
            score = np.zeros(len(rows), np.int64)
            score[np.searchsorted(rows, np.array(bundle["rows"], np.int64))] = bundle["scores"]
            for t in bundle["terms"]:
                if t["term"] in starts:
                    at = slice(starts[t["term"]], ends[t["term"]])
                    score[place[at]] += gain[at] * t["times"]
            to_come = sum(t["weight"] * t["times"] * _MOST for t in bundle["terms"] if t["stage"] > stage)
            left = np.flatnonzero(score)
            if len(left) > top:  # what can't reach the best any more goes
                left = left[score[left] + to_come >= np.partition(score[left], -top)[-top]]
            if not to_come:
                left = left[np.lexsort((rows[left], docs[left], -score[left]))][:top]
            bundle |= {"rows": rows[left], "docs": docs[left], "scores": score[left]}
        return pa.Table.from_pylist(items, _BUNDLES)
    return add


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each item (``item_id, text``).

    A document's score adds up, over the item's terms with repeats, the term's
    weight (higher for rarer terms) times how much the document is about it,
    in whole numbers.  Equal scores are ranked by id.  Documents without any
    of the terms are not ranked, so an item can have fewer rows, or none.

    Documents lie in blocks.  For each block, a bundle of every item passes
    through the stages in ``OWNERS``; it carries the scores of the documents
    found so far, and each stage adds what its own terms contribute.  The best
    of all blocks are ranked at the end.

    Null texts have no terms.  Items that are equal in id and text count once;
    those that share only an id are ranked apart.  Documents that repeat an id
    are ranked separately, and those without one after equal scores.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    result = work_path(spark, "ranked")
    with scratch(spark):
        return write_table(_ranked(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")),
                                   items.select("item_id", F.col("text").cast("string").alias("text")).distinct(), top), result)


def _ranked(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, work_path(spark, name))

    numbered = stored(items.withColumn("id", F.monotonically_increasing_id()), "items")
    wanted = spark.sparkContext.broadcast(hash_set(numbered.select("text").mapInArrow(_term_buckets, "bucket int")))
    kind = "id long, n long, terms array<struct<term:string,tf:long>>"
    asked = stored(numbered.select("id", "text").mapInArrow(_counter(None), kind)
                   .select(F.col("id").alias("item"), F.explode("terms").alias("t")).select("item", "t.term", F.col("t.tf").alias("times")), "asked")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counter(wanted.value)(batches)

    counted = stored(docs.mapInArrow(count, kind).withColumn("row", F.monotonically_increasing_id()), "counted")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    parts, blocks = 1 + numbered.count() // PART_ITEMS, 1 + size.docs // BLOCK_DOCUMENTS
    part = F.pmod(F.xxhash64("item"), F.lit(parts))

    occurs = counted.select("row", "id", "n", F.explode("terms").alias("t")).select("row", "id", "n", "t.*")
    df = occurs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    share = F.col("df") / F.lit(max(1, size.docs))
    weight = F.floor(1000 * F.log((F.lit(2.0 * size.docs) + 2) / (2.0 * F.col("df") + 1))).cast("long")
    terms = stored(asked.select("term").distinct().join(df, "term").select(
        "term", F.monotonically_increasing_id().alias("number"), weight.alias("weight"),
        sum((share > most).cast("int") for most in OWNERS[:-1]).alias("stage")), "terms")

    m = 25 + F.expr(f"(75 * n * {size.docs}L) div {max(1, size.words or 0)}L")
    owned = stored(asked.join(terms, "term").select(part.alias("part"), "term", "number", "weight", "stage").distinct(), "owned")
    postings = stored(
        occurs.withColumn("m", m).join(owned, "term").select(
            "part", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.col("number").alias("term"), "row",
            F.coalesce("id", F.lit(_NO_ID)).alias("doc"),
            (F.col("weight") * F.expr("(1000000000 * tf) div (1000 * tf + 8 * m)")).alias("gain"), "stage"), "postings")

    term = F.struct("stage", F.col("number").alias("term"), "weight", "times")
    none = F.array().cast("array<long>")
    bundles = (asked.join(terms, "term").groupBy("item").agg(F.collect_list(term).alias("terms"))
               .select(part.alias("part"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "item", "terms",
                       none.alias("rows"), none.alias("docs"), none.alias("scores")))
    for stage in range(len(OWNERS)):
        own = postings.where(F.col("stage") == stage).drop("stage")
        bundles = stored(bundles.groupBy("part", "block").cogroup(own.groupBy("part", "block")).applyInArrow(_stage(stage, top), _BUNDLE), "bundles")

    best = bundles.select("item", F.explode(F.arrays_zip("scores", "docs", "rows")).alias("d")).select("item", "d.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "docs", "rows")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(numbered.select(F.col("id").alias("item"), "item_id"), "item")
            .select("item_id", "rank", F.nullif("docs", F.lit(_NO_ID)).alias("doc_id"), F.col("scores").alias("score")))
