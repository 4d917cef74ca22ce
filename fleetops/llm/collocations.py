"""Mining phrases whose words keep company, from one count of the longest windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.llm.words import SplitTexts, buckets, byte_kinds, contained, few_texts, hash_set, split_texts
from fleetops.session import scratch, work_path
from fleetops.sinks.tables import write_table

LEAST = 100    # occurrences of a phrase
LONGEST = 5    # words of a phrase
BEST = 2000    # phrases of each language
NO_LANG = "und"

_KINDS = byte_kinds(b"\x20\x09", b".,;:!?\x0A\x0B\x0C\x0D")
_BYTES = 1 << 20  # of texts that are split at a time
_PARTS = 64       # a language's phrases are ranked in this many parts first


def _split(batch: pa.RecordBatch) -> Iterator[tuple[SplitTexts, pa.Array, np.ndarray, np.ndarray]]:
    """Words of some texts, their languages, and the places of single words and of pairs in the set of frequent ones."""
    for part in few_texts(batch, _BYTES):
        split = split_texts(part.column("text"), _KINDS)
        langs = part.column("lang").dictionary_encode()
        of_lang = np.array([xxhash.xxh3_64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
        hashes = split.hashes() ^ of_lang[langs.indices.to_numpy()][split.text]
        pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
        yield split, langs, buckets(hashes), buckets(pairs)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split, _, single, pair in _split(batch):
            places, n = np.unique(np.concatenate([single, pair[split.piece[:-1] == split.piece[1:]]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], ["bucket", "n"])


def count_windows(rows: DataFrame, least: int, longest: int) -> DataFrame:
    """Counts of the windows of ``longest`` words (``w1``, ``w2``, ...) that start at each word of ``(lang, text)``.

    A window is padded with empty words where its piece ends, and from the
    first word or pair of words on that occurs fewer than ``least`` times: no
    phrase that is frequent enough goes on there.  Pairs are looked up in a
    set of hashes, which may let some rare ones pass.
    """
    spark = rows.sparkSession
    counted = rows.mapInArrow(_bucket_counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequent = spark.sparkContext.broadcast(hash_set(counted.where(F.col("n") >= least)))
    names = [f"w{i + 1}" for i in range(longest)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, langs, single, pair in _split(batch):
                codes, total = split.codes, len(split.piece)
                goes_on = np.zeros(total, np.int64)
                goes_on[:-1] = contained(frequent.value, pair) & (split.piece[:-1] == split.piece[1:])
                length = np.zeros(total + 1, np.int64)
                for _ in range(longest - 1):
                    length[:-1] = goes_on * (1 + length[1:])
                length = (length[:-1] + 1) * contained(frequent.value, single)
                ahead = np.append(codes, np.zeros(longest, codes.dtype))
                pad = len(split.words.dictionary)
                columns = {n: np.where(i < length, ahead[i:i + total], pad) for i, n in enumerate(names)}
                columns["lang"] = langs.indices.to_numpy()[split.text]
                found = pa.table(columns).group_by(["lang", *names], use_threads=False).aggregate([([], "count_all")])
                words = pa.concat_arrays([split.words.dictionary, pa.array([""])])
                told = [langs.dictionary.take(found["lang"].combine_chunks()),
                        *[words.take(found[n].combine_chunks()) for n in names], found["count_all"].combine_chunks()]
                yield pa.RecordBatch.from_arrays(told, ["lang", *names, "n"])

    kind = ", ".join(["lang string", *[f"{n} string" for n in names], "n long"])
    return rows.mapInArrow(windows, kind).groupBy("lang", *names).agg(F.sum("n").alias("n"))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST,
                 longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language.

    Texts are split into pieces at punctuation and line ends, pieces into
    words at spaces and tabs, with A-Z in lower case.  A phrase has 2 to
    ``longest`` words and occurs ``a`` times, ``least`` or more.  Its score
    compares that with what its two parts (``l`` and ``r`` times) would give by
    chance among ``n`` words, at the cut where this is lowest.  A phrase that
    occurs no more often than a longer one that holds it is left out.

    Only the longest windows are counted; a rollup over their words adds up
    the counts of all shorter phrases.  Null and empty texts have no words, a
    null language is ``und``, repeated rows count each time, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    result = work_path(spark, "phrases")
    with scratch(spark):
        rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG)).alias("lang"),
                           F.col(text_col).cast("string").alias("text"))
        windows = write_table(count_windows(rows, least, longest), work_path(spark, "windows"))
        return write_table(_ranked(windows, least, longest, best), result)


def _ranked(windows: DataFrame, least: int, longest: int, best: int) -> DataFrame:
    spark = windows.sparkSession
    names = windows.columns[1:-1]
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # Of the columns after the first, the rightmost are left out: all of them for 2^longest - 1.
    sized = sums.where(F.col("left_out") < 2 ** longest).withColumn("words", longest - F.round(F.log2(F.col("left_out") + 1)).cast("int"))
    last = F.element_at(F.array(F.lit("."), *names), F.col("words") + 1)
    known = write_table(sized.where((last != "") & ((F.col("f") >= least) | (F.col("words") == 0)))
                        .select("lang", F.slice(F.array(*names), 1, F.col("words")).alias("words"), "f")
                        .withColumn("phrase", _joined(F.col("words"))), work_path(spark, "counts"))
    # Stored, so that joining them needs no task with all phrases of a language.
    totals = write_table(known.where(F.size("words") == 0).select("lang", F.col("f").alias("n")), work_path(spark, "totals"))
    phrases = known.where(F.size("words") > 0).select("lang", "phrase", "f")
    candidates = known.where(F.size("words") > 1).withColumnRenamed("f", "a")

    def looked_up(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = (candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .withColumn("first", _joined(F.expr("slice(words, 1, k)"))).withColumn("rest", _joined(F.expr("slice(words, k + 1, size(words))")))
            .join(looked_up("first", "l"), ["lang", "first"]).join(looked_up("rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("s")).select("lang", "phrase", "s.*"))
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), m ->
        transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))""")
    held = (candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
            .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(held, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)), F.lit(0)):
        kept = (kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
                .where(F.col("rank") <= best))
    return kept.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
