"""Quality, search and phrases against plain Python on small made-up rows, odd ones included."""

import collections
import itertools
import math
import random
import re
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetops.llm import bpe, collocations, lm_scoring, near_dedup, quality, search, words

# Made-up texts: nothing, only marks, repeated rows, control characters, capitals and words outside ASCII.
ODD = [None, "", " \t", "...!", "The cat. The CAT; the\tcat\nthe", "The cat. The CAT; the\tcat\nthe", "é É é\x00a \x01 ünd ünd", "a" * 5000]


def made_up(seed, n):
    draw = random.Random(seed)
    vocabulary = "red grey wolf dog cat runs sleeps the a in on hill house x1 é".split()
    return [draw.choice([" ", " ", "  "]).join(draw.choice(vocabulary) + draw.choice(["", "", "", ".", ","]) for _ in range(draw.randrange(1, 40)))
            for _ in range(n)]


def test_words_and_pieces():
    texts = [*ODD, "x", ""]
    kinds = words.byte_kinds(b" \t", b".,;:!?\n\r\x0b\x0c")
    got = words.split_texts(pa.array(["left out", *texts])[1:], kinds)
    want, piece = [], 0
    for i, t in enumerate(texts):
        for part in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")):
            want += [(w, piece, i) for w in re.findall("[^ \t]+", part)]
            piece += 1
    assert list(zip(got.words.to_pylist(), got.piece.tolist(), got.text.tolist())) == want
    assert len(got.piece_text) == piece


def plain_phrases(rows, least, longest, best):
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:j]) for i in range(len(w)) for j in range(i + 1, min(len(w), i + longest) + 1))
    many = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    dropped = {(p[0], *p[i:j]) for p, a in many.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and f[(p[0], *p[i:j])] == a}
    out = []
    for p, a in many.items():
        if p not in dropped:
            lang, w = p[0], p[1:]
            score, _, left, right = min((1000 * a * n[lang] // (f[(lang, *w[:k])] * f[(lang, *w[k:])]), k, f[(lang, *w[:k])], f[(lang, *w[k:])])
                                        for k in range(1, len(w)))
            out.append((lang, -score, -a, " ".join(w).encode(), left, right, n[lang]))
    ranked = []
    for lang, own in itertools.groupby(sorted(out), lambda x: x[0]):
        ranked += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (_, s, a, p, left, right, n) in enumerate(own) if i < best]
    return ranked


@pytest.mark.parametrize("least,best", [(2, 2000), (4, 7)])
def test_phrases_match_plain_counts(spark, least, best):
    rows = [(lang, t) for i, t in enumerate([*made_up(1, 150), *ODD]) for lang in (["en"], ["de", None])[i % 2]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"w1": F.lit(1), "n": F.lit("x")}).repartition(3)
    got = [tuple(r) for r in collocations.mine_phrases(docs, least=least, best=best).collect()]
    assert sorted(got) == sorted(plain_phrases(rows, least, 5, best))


def plain_ranks(docs, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    def terms(t):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    tf = {i: collections.Counter(terms(t)) for i, t in docs}
    size = {i: sum(c.values()) for i, c in tf.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    df = collections.Counter(w for c in tf.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in tf.items():
            m = 25 + 75 * size[i] * n // max(1, total)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in terms(text) if c[w]), i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0])[:top])]
    return out


@pytest.mark.parametrize("owners,block", [(search.OWNERS, 20_000), ((0.3, 0.6, 1.0), 30)])
def test_ranks_match_plain_scores(spark, monkeypatch, owners, block):
    monkeypatch.setattr(search, "OWNERS", owners)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(search, "PART_ITEMS", block)
    docs = list(enumerate([*made_up(2, 150), *ODD, *made_up(2, 30)], 5))
    items = list(enumerate([*made_up(3, 20), "wolf wolf WOLF nowhere", "nowhere", None, ""]))
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"row": F.lit(1), "block": F.lit("x")}).repartition(3)
    got = search.rank_documents(rows, spark.createDataFrame(items, "item_id long, text string"), top=6)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranks(docs, items, 6)


def test_marginals_match_all_labellings():
    draw = np.random.default_rng(3)
    counts, links = np.array([3, 1, 4]), draw.normal(size=(2, 2))
    links[0, 0] = 0
    values = draw.normal(size=counts.sum())
    good, pairs, norm = quality.forward_backward(values, counts, links)
    want, at = [], 0
    for n in counts:
        weight = {y: math.exp(sum(values[at + i] * y[i] for i in range(n)) + sum(links[a, b] for a, b in zip(y, y[1:])))
                  for y in itertools.product((0, 1), repeat=int(n))}
        total = sum(weight.values())
        norm -= math.log(total)
        want += [sum(w for y, w in weight.items() if y[i]) / total for i in range(n)]
        for i in range(1, n):
            assert np.allclose(pairs[at + i], [sum(w for y, w in weight.items() if y[i - 1:i + 1] == p) / total for p in quality.PAIRS])
        at += n
    assert np.allclose(good, want) and abs(norm) < 1e-9


def test_quality_finds_bad_lines(spark):
    """Bad texts, made up, have good lines too; which ones are bad is learned."""
    clean = made_up(4, 900)
    texts = [("\n".join(clean[3 * i:3 * i + 3]), 1) if i % 3 else (f"{clean[3 * i]}\n" + "## ".join(clean[3 * i + 1].split(" ") * 4) + "##", 0)
             for i in range(300)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, quality int").repartition(3)
    model = quality.train_quality(rows.where("doc_id < 200").select("doc_id", "text"), rows.select("doc_id", "quality"))
    held = rows.where("doc_id >= 200").select("quality", quality.quality(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in held]) > 0.9
    features, _, counts = quality.line_features(pa.array([texts[0][0]]))
    good = model.good_lines(features, counts)[0]
    assert good[0] > 0.5 > good[1]
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(quality.quality(F.col("text"), model).alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s <= 1 for r in odd) and odd[0] == odd[1] == odd[2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert collocations.mine_phrases(none).count() == search.rank_documents(none, items).count() == 0
    assert search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    model = quality.train_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.select(quality.quality(F.col("text"), model)).count() == 0


def plain_losses(texts, learned):
    """Difference of losses of each text by the definition; ``learned`` are the target's places."""
    split = [re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in texts]
    grams = [[(w,) for w in s] + list(zip(s, s[1:])) for s in split]
    held = collections.Counter(g for i in learned for g in set(grams[i]))
    counts = [collections.Counter(g for i in some for g in grams[i] if held[g] >= 2) for some in (learned, range(len(texts)))]
    totals = [sum(len(split[i]) for i in some) for some in (learned, range(len(texts)))]

    counts[1] = {g: n * totals[0] / totals[1] for g, n in counts[1].items()}
    total = totals[0]

    def loss(model, before, word):
        count = counts[model]
        if held[(word,)] < 2:
            return -math.log2((total - sum(n for g, n in count.items() if len(g) == 1) + 1) / (total + 1))
        share = count[(word,)] / total
        if held[(before, word)] >= 2:
            share = (count[(before, word)] + 4 * share) / (count[(before,)] + 4)
        return -math.log2(share)

    return [sum(loss(1, b, w) - loss(0, b, w) for b, w in zip([None, *s], s)) / max(1, len(s)) for s in split], [len(s) for s in split]


@pytest.mark.parametrize("frequent", [20, 1 << 18])
def test_loss_differences(spark, monkeypatch, frequent):
    """Scores equal the definition, whatever share of words is joined as a small table."""
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    texts = [*ODD, *made_up(5, 60), "собака бежит домой", "собака бежит", "кот спит"]
    learned = [*range(4, 30), len(texts) - 3, len(texts) - 2]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, gain string, n int")
    targets = spark.createDataFrame([(i,) for i in [*learned, 4, None, 999]], "doc_id long")
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, targets).collect()}
    want, n_words = plain_losses(texts, learned)
    assert [got[i].loss_difference for i in range(len(texts))] == pytest.approx(want, abs=1e-9)
    assert [got[i].n_words for i in range(len(texts))] == n_words
    assert got[len(texts) - 2].loss_difference > got[len(texts) - 1].loss_difference


def test_loss_differences_without_targets(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    for ids in (docs.limit(0), docs.where("doc_id is null")):
        assert [r.loss_difference for r in lm_scoring.score_documents(docs, ids.select("doc_id")).collect()] == [0, 0, 0]


def test_scoring_stores_no_occurrences(spark, monkeypatch):
    """What is stored on the way grows with the different words and pairs, not with the texts that hold them."""
    sizes, write_table = [], lm_scoring.write_table

    def counted(table, path):
        stored = write_table(table, path)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(lm_scoring, "write_table", counted)
    docs = spark.createDataFrame([(i, "a b c") for i in range(100)], "doc_id long, text string")
    assert lm_scoring.score_documents(docs, docs.select("doc_id")).count() == sizes.pop() == 100
    assert sizes and max(sizes) <= 6  # three words, two pairs and the total


def test_few_texts_at_a_time():
    """Parts are bounded in rows and bytes, and hold every row once and in order."""
    texts = ["a" * 30, None, "b" * 30, "c" * 500, "", *["d"] * 9]
    batch = pa.RecordBatch.from_pydict({"text": ["left out", *texts]}).slice(1)
    parts = [p.column("text").to_pylist() for p in words.few_texts(batch, 60, most=4)]
    assert [t for p in parts for t in p] == texts
    assert all(len(p) <= 4 and (len(p) == 1 or sum(len(t or "") for t in p) <= 60) for p in parts)
    assert len(list(words.few_texts(batch.slice(0, 0), 60))) == 0


def test_large_batches_are_taken_in_parts():
    """Sketches and sets of a large batch come in parts, one row for every text, and its words go to the tokenizer in parts."""
    texts = [f"text {i} of a large batch" for i in range(3000)]
    batch = pa.RecordBatch.from_pydict({"id": range(3000), "text": texts})
    for step in (near_dedup._sketch, near_dedup._sets):
        parts = list(step(iter([batch])))
        assert [i for p in parts for i in p.column("id").to_pylist()] == [*range(3000)]
        assert max(map(len, parts)) <= 1024

    sizes = []

    class Lengths:
        """Stands in for a tokenizer: a text's only token is its length."""

        def encode_batch_fast(self, some, add_special_tokens):
            sizes.append(len(some))
            return [SimpleNamespace(ids=[len(t)]) for t in some]

    assert [int.from_bytes(p, sys.byteorder) for p in bpe._packed(Lengths(), texts)] == [*map(len, texts)]
    assert max(sizes) <= 2048 and sum(sizes) == 3000
