"""Scoring documents by the difference of two n-gram models' losses."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.llm.words import buckets, byte_kinds, contained, few_texts, hash_set, mixed, split_texts
from fleetops.session import scratch, work_path
from fleetops.sinks.tables import write_table

LEAST = 2          # target documents that must hold a word or a pair of words of the models
SMOOTHING = 4.0    # weight of a word's own share after another word, in observations
FREQUENT = 1 << 20  # at most so many words and pairs are looked up where the texts are read

_KINDS = byte_kinds(b"\x20\x09\x0A\x0B\x0C\x0D")
_BYTES = 4 << 20  # of texts that are split at a time
_ALL = 0          # the gram that stands for all words


def _pair(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + last)


def _grams(texts: pa.Array, known: np.ndarray | None):
    """Words per text; the different grams with their first and last words; and the text, gram and number of what occurs.

    Grams are hashes of single words, whose first word is 0, and of pairs.
    """
    split = split_texts(texts, _KINDS)
    words = mixed(split.hashes())
    follows = np.flatnonzero(split.text[:-1] == split.text[1:])
    first = np.concatenate([np.zeros(len(words), np.uint64), words[follows]])
    last = np.concatenate([words, words[follows + 1]])
    grams = np.concatenate([words, _pair(words[follows], words[follows + 1])])
    text = np.concatenate([split.text, split.text[follows]])
    if known is not None:
        wanted = contained(known, buckets(grams))
        first, last, grams, text = first[wanted], last[wanted], grams[wanted], text[wanted]
    different, at, code = np.unique(grams, return_index=True, return_inverse=True)
    size = max(1, len(different))
    found, times = np.unique(text * size + code, return_counts=True)
    parts = [a.view(np.int64) for a in (different, first[at], last[at])]
    return np.bincount(split.text, minlength=len(texts)), parts, found // size, found % size, times


def _target_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each gram, and how often it occurs."""
    for batch in batches:
        for part in few_texts(batch, _BYTES):
            n, parts, _, code, times = _grams(part.column("text"), None)
            docs = np.bincount(code, minlength=len(parts[0]))
            sums = np.bincount(code, times, len(parts[0])).astype(np.int64)
            columns = [*(np.append(p, _ALL) for p in parts[1:]), np.append(docs, np.count_nonzero(n)), np.append(sums, n.sum())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["first", "last", "docs", "target"])


def _with_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        gram = np.where(first == 0, last, _pair(first, last)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(gram), *batch.columns], ["gram", *batch.schema.names])


def _gram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(buckets(batch.column("gram").to_numpy().view(np.uint64)))], ["bucket"])


def score_documents(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words, loss_difference``: how much better the target's model fits a text, in bits per word.

    The target model learns the documents whose id is in ``target_ids``, the
    background model all documents.  Both predict each word from the one
    before it and share one vocabulary: the words, and the pairs of words, that
    at least ``LEAST`` target documents hold.  All other words count as one
    unknown word, and after an unknown pair a word has its own share.  So a
    document's private words don't tell whether it was learned from.  The
    background's counts are scaled to the target's number of words, so that
    smoothing weighs alike in both.  The score is the mean over the words of
    background loss minus target loss: higher means more like the target.

    Words are what stands between white space, with A-Z in lower case.  Null
    texts and those without words score 0, as do all when no target document
    has words.  Repeated rows count and are scored each.
    """
    result = work_path(docs.sparkSession, "scores")
    ids = target_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    with scratch(docs.sparkSession):
        return write_table(_scored(rows, ids).withColumnRenamed("id", id_col), result)


def _scored(rows: DataFrame, ids: DataFrame) -> DataFrame:
    spark = rows.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        return write_table(table, work_path(spark, name))

    # The targets grow with the corpus, so they are merged by id and never broadcast.
    learned = (rows.join(ids.hint("merge"), "id", "left_semi").select("text")
               .mapInArrow(_target_counts, "first long, last long, docs long, target long")
               .groupBy("first", "last").agg(F.sum("docs").alias("docs"), F.sum("target").alias("target")))
    target = stored(learned.where((F.col("docs") >= LEAST) | (F.col("last") == _ALL))
                    .mapInArrow(_with_gram, "gram long, first long, last long, docs long, target long"), "target")
    known = spark.sparkContext.broadcast(hash_set(target.select("gram").mapInArrow(_gram_buckets, "bucket int")))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in few_texts(batch, _BYTES):
                n, parts, _, code, times = _grams(part.column("text"), known.value)
                sums = np.bincount(code, times, len(parts[0])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(parts[0], _ALL)), pa.array(np.append(sums, n.sum()))], ["gram", "n"])

    background = rows.select("text").mapInArrow(occurrences, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("background"))
    counts = stored(target.join(background, "gram"), "counts")
    totals = counts.where(F.col("gram") == _ALL).select("target", "background").first()
    in_target, in_all = totals or (0, 0)
    counts = counts.where(F.col("gram") != _ALL)

    words = counts.where("first = 0").select(F.col("last").alias("word"), F.col("target").alias("t"), F.col("background").alias("b"))
    seen = words.agg(F.coalesce(F.sum("t"), F.lit(0)).alias("t"), F.coalesce(F.sum("b"), F.lit(0)).alias("b")).first()
    scale = in_target / max(1, in_all)
    unknown = math.log2((in_target - seen.t + 1) / ((in_all - seen.b) * scale + 1))

    # What a word adds to the gain of an unknown one, and a pair to that of its last word.
    share_t, share_b = F.col("t") / F.lit(float(in_target)), F.col("b") / F.lit(float(in_all))
    alone = F.log2(share_t / share_b)
    after_t = (F.col("target") + SMOOTHING * share_t) / (F.col("first_t") + SMOOTHING)
    after_b = (F.col("background") * scale + SMOOTHING * share_b) / (F.col("first_b") * scale + SMOOTHING)
    pairs = (counts.where("first != 0").join(words.toDF("first", "first_t", "first_b"), "first")
             .join(words.withColumnRenamed("word", "last"), "last"))
    gains = stored(words.select(F.col("word").alias("gram"), (alone - unknown).alias("gain"), F.col("b").alias("n"))
                   .unionByName(pairs.select("gram", (F.log2(after_t / after_b) - alone).alias("gain"), F.col("background").alias("n"))), "gains")

    # Words are counted alone and in pairs, so no more than FREQUENT grams can be this frequent.
    often = F.col("n") * FREQUENT > 2 * in_all
    frequent = gains.where(often).select("gram", "gain").toArrow().sort_by("gram")
    near = spark.sparkContext.broadcast((frequent["gram"].to_numpy(), frequent["gain"].to_numpy()))
    id_type = rows.schema["id"].dataType.simpleString()

    def gained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its words and what frequent grams add, and one for each other gram in it."""
        grams, gain = near.value
        for batch in batches:
            for part in few_texts(batch, _BYTES):
                n, parts, text, code, times = _grams(part.column("text"), known.value)
                place = np.searchsorted(grams, parts[0])
                told = np.append(grams, _ALL)[place] == parts[0]
                adds = np.where(told, np.append(gain, 0.0)[place], 0.0)
                rest = ~told[code]
                row = part.column("row").to_numpy()
                # A text's own row is joined with no gram; its number spreads such rows over the tasks.
                columns = {"row": np.append(row, row[text[rest]]), "gram": np.append(mixed(row.view(np.uint64)).view(np.int64), parts[0][code[rest]]),
                           "times": np.append(n, times[rest])}
                others = int(rest.sum())
                own = np.bincount(text, adds[code] * times, len(part)).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns.values()), pa.concat_arrays([part.column("id"), pa.nulls(others, part.column("id").type)]),
                     pa.concat_arrays([pa.array(own), pa.nulls(others, pa.float64())])],
                    [*columns, "id", "own"])

    found = (rows.withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(gained, f"row long, gram long, times long, id {id_type}, own double"))
    is_text = F.col("own").isNotNull()
    sums = (found.join(gains.where(~often).select("gram", "gain"), "gram", "left").groupBy("row")
            .agg(F.first("id", ignorenulls=True).alias("id"), F.sum(F.when(is_text, F.col("times"))).alias("n_words"),
                 F.sum(F.coalesce("own", F.col("gain") * F.col("times"), F.lit(0.0))).alias("gain")))
    mean = F.when(F.col("n_words") > 0, unknown + F.col("gain") / F.col("n_words")).otherwise(0.0)
    return sums.select("id", "n_words", mean.alias("loss_difference"))
