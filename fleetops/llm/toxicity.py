"""Scoring texts for insults with a subsequence-kernel support vector machine."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.session import work_path
from fleetops.sinks.tables import write_table

DECAY = 0.5             # weight of one more character between the first and the last of a subsequence
ORDER = 3               # characters of a subsequence
WINDOW = 14             # longer words are scored by overlapping stretches of this length
LANDMARKS = 160         # words that span the kernel's approximation
TRAINING_TEXTS = 24_000  # labelled texts that are read at most
LETTERS = 27            # a-z and, as 0, what only fills a gap

_SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")


def _letters() -> np.ndarray:
    """1 to 26 for a-z in either case, with or without accents; 0 for the rest."""
    base = [unicodedata.normalize("NFD", chr(c))[0].lower() for c in range(0x250)]
    return np.array([ord(b) - 96 if "a" <= b <= "z" else 0 for b in base], np.int64)


def words_of(text: str) -> list[str]:
    """Words in lower case; single characters set apart by spaces also count as one word."""
    text = text.lower()
    return text.split() + [m.replace(" ", "") for m in _SPACED.findall(text)]


def stretches(word: str) -> list[str]:
    """The word, or its overlapping windows if it is long."""
    if len(word) <= WINDOW:
        return [word]
    return [word[i:i + WINDOW] for i in range(0, len(word) - WINDOW // 2, WINDOW // 2)]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, letter matrix) for each length that can hold a subsequence."""
    table = _letters()
    lengths = np.array([len(w) for w in words])
    for n in range(ORDER, WINDOW + 1):
        at = np.flatnonzero(lengths == n)
        if len(at):
            codes = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le", "surrogatepass"), np.uint32)
            yield at, np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 0).reshape(-1, n)


def subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Code and weight of every subsequence, for all rows at once; -1 where a gap filler is in it."""
    for i, j, k in itertools.combinations(range(letters.shape[1]), ORDER):
        a, b, c = letters[:, i], letters[:, j], letters[:, k]
        yield np.where((a > 0) & (b > 0) & (c > 0), (a * LETTERS + b) * LETTERS + c, 0), DECAY ** (k - i + 1)


def spelling(word: str, table: np.ndarray) -> str:
    """The word as its subsequences see it: a-z, dots for gap fillers, none of them at the ends."""
    return "".join([chr(96 + table[c]) if c < len(table) and table[c] else "." for c in map(ord, word)]).strip(".")


def coded(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and weights of all subsequences, and the length of each word's feature vector."""
    codes, weights = zip(*subsequences(letters))
    codes, weights = np.stack(codes, axis=1), np.array(weights)
    # The length adds up each subsequence's weights over all its places first.
    order = np.argsort(codes, axis=1)
    ordered = np.take_along_axis(codes, order, axis=1)
    sums = np.cumsum(weights[order], axis=1)
    last = np.append(ordered[:, 1:] != ordered[:, :-1], np.ones((len(codes), 1), bool), axis=1)
    upto = np.maximum.accumulate(np.where(last, sums, 0), axis=1)
    before = np.append(np.zeros((len(codes), 1)), upto[:, :-1], axis=1)
    norm = np.sqrt((np.where(last & (ordered > 0), sums - before, 0) ** 2).sum(axis=1))
    return codes, weights, np.maximum(norm, 1e-6)


def projected(words: list[str], axes: np.ndarray) -> np.ndarray:
    """``features(words) @ axes`` without the features, which are mostly zeros."""
    out = np.zeros((len(words), axes.shape[1]), np.float32)
    for at, letters in by_length(words):
        for i in range(0, len(at), 1024):
            codes, weights, norm = coded(letters[i:i + 1024])
            total = np.zeros((len(codes), axes.shape[1]), np.float32)
            for code, weight in zip(codes.T, weights.astype(np.float32)):
                total += axes[code] * weight
            out[at[i:i + 1024]] = total / norm[:, None]
    return out


def features(words: list[str]) -> np.ndarray:
    """Normalised weights of all letter subsequences; dot products are kernel values."""
    out = np.zeros((len(words), LETTERS ** ORDER), np.float32)
    for at, letters in by_length(words):
        for code, weight in subsequences(letters):
            out[at, code] += weight
    out[:, 0] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


@dataclass
class ToxicityModel:
    """Support vector machine over words, folded into one weight per subsequence."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Decision values; words too short for a subsequence get the offset."""
        out = np.full(len(words), self.offset)
        for at, letters in by_length(words):
            codes, weights, norm = coded(letters)
            out[at] += self.weights[codes] @ weights / norm
        return out

    def text_values(self, texts: list[str | None], known: dict[str, float]) -> list[float]:
        """Decision value of each text: that of its worst word."""
        split = [words_of(t or "") for t in texts]
        new = list({w for words in split for w in words if w not in known})
        parts = [stretches(w) for w in new]
        flat = [p for some in parts for p in some]
        scores = np.concatenate([np.zeros(0), *[self.word_scores(flat[i:i + 8192]) for i in range(0, len(flat), 8192)]])
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        if new:
            known.update(zip(new, np.maximum.reduceat(scores, starts).tolist()))
        return [max(map(known.__getitem__, words), default=self.offset) for words in split]

    def probability(self, values: list[float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(values, float) + self.shift, -30, 30)))


def _machine(examples: DataFrame, size: int, ridge: float = 1e-3) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on what lies inside the margin.

    Every row (``vector, positive, negative``) is an example of both sides, with
    a weight for each.  Tasks add up their rows' matrices; only the sums are gathered.
    """
    weights = np.zeros(size + 1)
    for _ in range(30):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 2, size + 1))
            for batch in batches:
                data = np.ones((len(batch), size + 1))
                data[:, :-1] = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float16).reshape(-1, size)
                value = data @ weights
                up, down = np.where(value < 1, batch.column(1), 0), np.where(value > -1, batch.column(2), 0)
                total[:-1] += data.T @ (data * (up + down)[:, None])
                total[-1] += data.T @ (up - down)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        total = sum(np.frombuffer(r.total).reshape(size + 2, size + 1) for r in examples.mapInArrow(sums, "total binary").collect())
        new = np.linalg.solve(total[:-1] + ridge * np.eye(size + 1), total[-1])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn insults from texts labelled as toxic or not (``doc_id, toxic``).

    A text's label holds for its words, all of which are learned from; words
    that only toxic texts use get a positive side.  At most ``most_texts`` labelled texts are read, drawn by a
    hash of their id; a fifth of them sets the probabilities.  Labels of null
    and texts without a label are ignored.  Without toxic texts every text
    scores near 0.
    """
    drawn = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
    known = F.broadcast(drawn.withColumn("tuning", F.pmod(F.xxhash64(F.lit("tuning"), "doc_id"), F.lit(5)) == 0))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _letters()
        for batch in batches:
            rows = [(spelling(p, table), toxic) for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for w in set(words_of(text or "")) for p in stretches(w) if len(p) >= ORDER]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()),
                                              pa.array([t for _, t in rows], pa.int32())], ["word", "toxic"])

    spark = docs.sparkSession
    counted = write_table(texts.where("not tuning").select("text", "toxic").mapInArrow(count, "word string, toxic int")
                          .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")),
                          work_path(spark, "training-words"))
    sizes = {r.toxic: r["count"] for r in texts.where("not tuning").groupBy("toxic").count().collect()}
    spelled = counted.where(F.length("word") >= ORDER)
    if not sizes.get(1) or not sizes.get(0) or spelled.isEmpty():
        return ToxicityModel(np.zeros(LETTERS ** ORDER), -1.0, 1.0, -4.0)
    bad, good = F.col("bad") / sizes[1], (F.col("n") - F.col("bad")) / sizes[0]
    # Landmarks: the words that tell most about the label, then the most frequent ones.
    telling = spelled.orderBy(F.desc((bad - good) / F.sqrt(bad + good + 1e-3)), F.desc("n"), "word").limit(LANDMARKS // 2)
    frequent = spelled.orderBy(F.desc("n"), "word").limit(LANDMARKS)
    marks = list(dict.fromkeys([r.word for part in (telling, frequent) for r in part.collect()]))[:LANDMARKS]
    base = features(marks).astype(float)
    values, vectors = np.linalg.eigh(base @ base.T)
    axes = base.T @ (vectors / np.sqrt(np.maximum(values, 1e-4)))
    shared = spark.sparkContext.broadcast(axes.astype(np.float32))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = projected(batch.column(0).to_pylist(), shared.value).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), *batch.columns[1:]],
                                             ["vector", "positive", "negative"])

    examples = write_table(counted.select("word", bad.alias("positive"), (4 * good).alias("negative"))
                           .repartition(2 * spark.sparkContext.defaultParallelism)
                           .mapInArrow(project, "vector binary, positive double, negative double"),
                           work_path(spark, "training-vectors"))
    weights = _machine(examples, len(marks))
    model = ToxicityModel(axes @ weights[:-1], float(weights[-1]))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.text_values(batch.column(0).to_pylist(), {}), pa.float64()),
                                              batch.column(1)], ["value", "toxic"])

    tuned = texts.where("tuning").select("text", "toxic").mapInArrow(value, "value double, toxic int").toPandas()
    if tuned.toxic.nunique() == 2:
        x, y = tuned.value.to_numpy(), tuned.toxic.to_numpy()
        line = np.zeros(2)
        data = np.stack([x, np.ones_like(x)], axis=1)
        for _ in range(50):  # logistic regression with a small ridge
            p = 1 / (1 + np.exp(-np.clip(data @ line, -30, 30)))
            step = np.linalg.solve(data.T @ (data * (p * (1 - p))[:, None]) + 0.05 * np.eye(2),
                                   data.T @ (y - p) - 0.05 * line)
            line += step
        model.slope, model.shift = map(float, line)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts score as a text without insults."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for batch in batches:
            values = []
            for at in range(0, len(batch), 512):
                values += model.text_values(batch[at:at + 512].to_pylist(), known)
                if len(known) > 250_000:
                    known.clear()
            yield pa.array(model.probability(values), pa.float64())

    return score(text.cast("string"))
