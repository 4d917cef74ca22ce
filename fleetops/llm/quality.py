"""Judging the quality of texts line by line with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.llm.words import byte_kinds, split_texts
from fleetops.session import scratch, work_path
from fleetops.sinks.tables import write_table

TRAINING_TEXTS = 20_000  # labelled texts that are read at most
ROUNDS = 3               # of learning and of looking again at which lines of bad texts are bad
STEPS = 15               # at most, in a round
RIDGE = 1.0

_KINDS = byte_kinds(b"\x20\x09\x0B\x0C\x0D", b"\n")
_TEXTS = 1024  # that are looked at together
# Bytes by what they are: letters (in lower case by then), digits, blanks, marks of sentences, brackets and quotes, other ASCII, the rest.
_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b".,;:", b"!?", b"()[]\"'-"]
_GROUP = np.array([next((i for i, g in enumerate(_GROUPS) if b in g), len(_GROUPS) + (b > 127)) for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
LINE_FEATURES = len(_GROUPS) + 2 + 7
FEATURES = 3 * LINE_FEATURES + 1
PAIRS = [(0, 1), (1, 0), (1, 1)]  # labels of neighbouring lines, against two bad ones
_OWN = np.isin(np.arange(FEATURES + len(PAIRS)), [*range(LINE_FEATURES), FEATURES - 1])  # weights that look at no other line


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with words, their lengths in bytes, and how many such lines each text has.

    A line has its own features and those of the lines around it.  A text
    without words has one line without features.
    """
    texts = texts.cast(pa.string()).fill_null("")
    split = split_texts(texts, _KINDS)
    lines = len(split.piece_text)
    size = np.bincount(split.piece_at, minlength=lines).astype(float)
    groups = len(_GROUPS) + 2
    shares = np.bincount(split.piece_at * groups + _GROUP[split.data], minlength=lines * groups).reshape(lines, groups)
    whole = np.frombuffer(b"".join(t.encode() for t in texts.to_pylist()), np.uint8)
    upper = np.bincount(split.piece_at, _UPPER[whole], lines)
    words = np.bincount(split.piece, minlength=lines).astype(float)
    codes, piece = split.codes.astype(np.int64), split.piece
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (piece[1:] == piece[:-1])
    different = np.bincount(np.unique(piece * (len(split.words.dictionary) + 1) + codes) // (len(split.words.dictionary) + 1), minlength=lines)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(words, 1)
    own = np.column_stack([shares * per_byte[:, None], upper * per_byte, np.log1p(size) / 10, (size - words) * per_word / 20,
                           np.bincount(piece, again, lines) * per_word, 1 - different * per_word,
                           (1 - different * per_word) * (words > 20), words == 1])
    empty = np.bincount(split.text, minlength=len(texts)) == 0
    first = np.append(True, split.piece_text[1:] != split.piece_text[:-1]) if lines else np.zeros(0, bool)
    keep = (words > 0) | (empty[split.piece_text] & first)
    own, text = own[keep] * (words[keep] > 0)[:, None], split.piece_text[keep]
    same = (text[1:] == text[:-1])[:, None]
    none = np.zeros((min(1, len(own)), LINE_FEATURES))
    before, after = np.concatenate([none, own[:-1] * same]), np.concatenate([own[1:] * same, none])
    return (np.column_stack([own, before, after, np.ones(len(own))]), np.maximum(size[keep], 1),
            np.bincount(text, minlength=len(texts)))


def forward_backward(values: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability that each line is good, those of each ``PAIRS`` with the line before it, and the log of all weights.

    ``values`` are log-odds of single lines, ``counts`` the lines of each text
    and ``links[a, b]`` the log-weight of label b after label a.  All texts
    take their steps together, the longest first in order.
    """
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    own = np.column_stack([np.zeros(len(values)), values])
    ahead, back = own.copy(), np.zeros_like(own)
    steps = [starts[:np.searchsorted(-sizes, -t)] + t for t in range(1, sizes[0] if len(sizes) else 0)]
    for at in steps:
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + links[0], ahead[at - 1, 1:] + links[1])
    for at in reversed(steps):
        after = own[at] + back[at]
        back[at - 1] = np.logaddexp(after[:, :1] + links[:, 0], after[:, 1:] + links[:, 1])
    total = np.logaddexp(*(ahead + back).T)
    later = np.ones(len(values), bool)
    later[starts] = False
    previous = np.roll(ahead, 1, axis=0)
    pairs = np.column_stack([np.exp(np.where(later, previous[:, a] + links[a, b] + own[:, b] + back[:, b] - total, -np.inf)) for a, b in PAIRS])
    return np.exp(ahead[:, 1] + back[:, 1] - total), pairs, float(total[starts].sum())


@dataclass
class QualityModel:
    """Weights of line features and of neighbouring labels, and how a text's share of good lines becomes its score."""

    weights: np.ndarray
    slope: float = 6.0
    shift: float = -3.0

    def good_lines(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        links = np.zeros((2, 2))
        for (a, b), w in zip(PAIRS, self.weights[FEATURES:]):
            links[a, b] = w
        return forward_backward(features @ self.weights[:FEATURES], counts, links)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """The good part of each text, lines counted by their length."""
        features, sizes, counts = line_features(texts)
        text = np.repeat(np.arange(len(texts)), counts)
        return np.bincount(text, self.good_lines(features, counts)[0] * sizes, len(texts)) / np.bincount(text, sizes, len(texts))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.shares(texts) + self.shift)))


def _line_labels(model: QualityModel | None, features: np.ndarray, counts: np.ndarray, good: np.ndarray) -> np.ndarray:
    """All lines of a good text are good; of a bad one, those that the model so far takes for bad, at least one."""
    of_text = np.repeat(good, counts)
    if model is None:
        return of_text
    found = model.good_lines(features, counts)[0]
    starts = np.cumsum(counts) - counts
    worst = np.repeat(np.minimum.reduceat(found, starts), counts)
    return np.where(of_text == 1, 1, (found > 0.5) & (found > worst)).astype(int)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The line features of each text as one value, so that they are found once for all steps."""
    for large in batches:
        for at in range(0, len(large), _TEXTS):
            batch = large.slice(at, _TEXTS)
            features, _, counts = line_features(batch.column("text"))
            lines = [x.tobytes() for x in np.split(features.astype(np.float32), np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), batch.column("quality")], ["lines", "quality"])


def _unpacked(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines, and how many each text has."""
    rows = lines.to_pylist()
    features = np.frombuffer(b"".join(rows), np.float32).reshape(-1, FEATURES).astype(float)
    return features, np.array([len(r) // (4 * FEATURES) for r in rows])


def _sums(examples: DataFrame, weights: np.ndarray, labeller: QualityModel | None) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the lines' labels, its gradient, and the curvature; each task adds up its own texts."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, model = np.zeros((size + 2, size)), QualityModel(weights)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.slice(at, _TEXTS)
                features, counts = _unpacked(part.column("lines"))
                label = _line_labels(labeller, features, counts, part.column("quality").to_numpy())
                good, pairs, norm = model.good_lines(features, counts)
                later = np.ones(len(label), bool)
                later[np.cumsum(counts) - counts] = False
                told = np.column_stack([(np.roll(label, 1) == a) & (label == b) & later for a, b in PAIRS])
                total[0, 0] += (features @ weights[:FEATURES]) @ label + (told @ weights[FEATURES:]).sum() - norm
                total[1] += np.append(features.T @ (label - good), (told - pairs).sum(axis=0))
                total[2:2 + FEATURES, :FEATURES] += features.T @ (features * (good * (1 - good))[:, None])
                total[2 + FEATURES:, FEATURES:] += np.diag((pairs * (1 - pairs)).sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    total = sum(np.frombuffer(r.total).reshape(size + 2, size) for r in examples.mapInArrow(add, "total binary").collect())
    return total[0, 0], total[1], total[2:]


def _learned(examples: DataFrame, weights: np.ndarray, labeller: QualityModel | None) -> np.ndarray:
    """Newton steps, halved whenever one goes too far.

    Until the lines of bad texts have labels of their own, lines are judged alone.
    """
    free = np.full(len(weights), labeller is not None) | _OWN
    best, value, step = weights, -np.inf, np.zeros_like(weights)
    for _ in range(STEPS):
        likelihood, slope, curve = _sums(examples, best + step, labeller)
        likelihood -= RIDGE / 2 * ((best + step) ** 2).sum()
        if likelihood < value:
            step = step / 2
            continue
        done = likelihood - value < 1e-4 * abs(likelihood)
        best, value = best + step, likelihood
        if done:
            break
        step = np.zeros_like(best)
        step[free] = np.linalg.solve((curve + RIDGE * np.eye(len(best)))[np.ix_(free, free)], (slope - RIDGE * best)[free])
    return best


def _line_through(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic regression with a small ridge."""
    line, data = np.zeros(2), np.column_stack([x, np.ones_like(x)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-data @ line))
        line += np.linalg.solve(data.T @ (data * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), data.T @ (y - p) - 0.1 * line)
    return float(line[0]), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Learn good and bad lines from texts labelled as good or bad (``doc_id, quality`` of 1 or 0).

    Labels are of texts, so which lines of a bad text are bad is found in
    ``ROUNDS`` of learning.  At most ``most_texts`` labelled texts are read,
    drawn by a hash of their id; a fifth of them sets how line marginals
    become scores.  Labels of null and texts without a label are ignored.
    Without texts of both kinds every text gets the same score.
    """
    spark = docs.sparkSession
    drawn = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
    with scratch(spark):
        tuning = F.pmod(F.xxhash64(F.lit("tuning"), "doc_id"), F.lit(5)) == 0
        texts = write_table(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
                            .select("text", "quality", tuning.alias("tuning")), work_path(spark, "labelled"))
        kinds = {(r.tuning, r.quality) for r in texts.select("tuning", "quality").distinct().collect()}
        weights = np.zeros(FEATURES + len(PAIRS))
        if not {(False, 0), (False, 1)} <= kinds:
            return QualityModel(weights, 0.0, 0.0)
        examples = write_table(texts.where("not tuning").select("text", "quality").mapInArrow(_packed, "lines binary, quality int"),
                               work_path(spark, "lines"))
        model = None
        for _ in range(ROUNDS):
            weights = _learned(examples, weights, model)
            model = QualityModel(weights)

        def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(model.shares(batch.column("text"))), batch.column("quality")], ["share", "quality"])

        if {(True, 0), (True, 1)} <= kinds:
            tuned = texts.where("tuning").select("text", "quality").mapInArrow(share, "share double, quality int").toArrow()
            model.slope, model.shift = _line_through(tuned["share"].to_numpy(), tuned["quality"].to_numpy())
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a whole text, higher for better ones; null and empty texts count as one line without words."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[model.scores(batch.slice(at, _TEXTS)) for at in range(0, len(batch), _TEXTS)]]))

    return score(text.cast("string"))
