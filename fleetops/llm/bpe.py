"""Byte-level BPE encoding through a table of distinct words, and decoding."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetops.llm.words import small_parts
from fleetops.session import work_path
from fleetops.sinks.tables import write_table

TABLE_WORDS = 300_000  # words in the table; bounds what every task holds
LONGEST_WORD = 40      # longer ones are hardly ever repeated
_HELD_COUNTS = 400_000
_HELD_WORDS = 400_000   # words beside the table that a task remembers
_ENCODED_WORDS = 2048   # words given to the tokenizer at a time

_SPACE_RUN = re.compile(r" (?!\S)")
_WORD_START = re.compile(r" (?=\S)")
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATED = re.compile(rf"([{_LATIN}]+)([.,;:!?|]+\n?|\n)([{_LATIN}]*)")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The definition of a byte-level BPE tokenizer (a ``tokenizers`` JSON file)."""
    return spark.read.text(path, wholetext=True).first()[0]


def open_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer itself, single-threaded, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str, special: list[str]) -> list[str]:
    """A text cut before every single space that a visible character follows.

    The space is left out, so all words but the first stand for themselves
    with a space in front.  The tokenizer never joins characters across these
    places, so words can be encoded one by one.  A text with a special token's
    string stays whole, as white space beside one is cut differently.
    """
    if any(s in text for s in special):
        return [text]
    return _WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def word_parts(word: str) -> list[str]:
    """A word cut around its punctuation, where the tokenizer cuts too.

    Parts that do not follow a space are marked by one in front, which no
    other word has.
    """
    if cut := _PUNCTUATED.fullmatch(word):
        return [cut[1], " " + cut[2], *([" " + cut[3]] if cut[3] else [])]
    return [word]


def word_counts(docs: DataFrame, text_col: str, special: list[str]) -> DataFrame:
    """How often each part of a word occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            kept: Counter[str] = Counter()
            for word, n in seen.items():
                for part in word_parts(word) if len(word) <= LONGEST_WORD else ():
                    kept[part] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                              ["word", "n"])
        for batch in small_parts(batches):
            for text in batch.column(0):
                seen.update(split_words(text.as_py() or "", special)[1:])
                if len(seen) > _HELD_COUNTS:
                    yield told()
        yield told()

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def word_table(docs: DataFrame, definition: str, text_col: str = "text", size: int = TABLE_WORDS) -> dict[str, bytes]:
    """Ids of the most frequent words, each encoded once, as packed 32-bit numbers.

    All words of all texts are counted.  The table takes the words above the
    lowest count at which they still fit ``size``.
    """
    special = [t.content for t in open_tokenizer(definition).get_added_tokens_decoder().values()]
    counts = write_table(word_counts(docs, text_col, special).where("n > 1"), work_path(docs.sparkSession, "words"))
    least, total = None, 0
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        total += words
        if total > size:
            break
        least = n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = open_tokenizer(definition)
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_encoded(tokenizer, words), pa.binary())],
                                             ["word", "ids"])

    if least is None:
        return {}
    table = counts.where(F.col("n") >= least).select("word").mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def _packed(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    # The tokenizer's own results take about a kilobyte a word, so they are made for a few at a time.
    return [array("i", e.ids).tobytes() for at in range(0, len(texts), _ENCODED_WORDS)
            for e in tokenizer.encode_batch_fast(texts[at:at + _ENCODED_WORDS], add_special_tokens=False)]


def _encoded(tokenizer: Tokenizer, parts: list[str]) -> list[bytes]:
    return _packed(tokenizer, [p[1:] if p[:1] == " " else " " + p for p in parts])


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                     table_size: int = TABLE_WORDS) -> DataFrame:
    """``ids``, the token ids of every whole text, as the tokenizer gives them.

    Texts are split into words; frequent words take their ids from the table,
    put together by position.  Words below the table's cut are encoded where
    they stand, and remembered for a while: shipping their places through a
    shuffle costs more than encoding them.  Special tokens in a text are recognised; none
    are added.  Null and empty texts have no ids.  Repeated rows are encoded
    separately; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(word_table(rows, definition, size=table_size))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, table = open_tokenizer(definition), shared.value
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        known = dict(table)
        for batch in small_parts(batches):
            texts = [split_words(t or "", special) for t in batch.column(1).to_pylist()]
            first = _packed(tokenizer, [words.pop(0) for words in texts])
            if len(known) > len(table) + _HELD_WORDS:
                known = dict(table)
            cut = {w: word_parts(w) for w in set(chain.from_iterable(texts)).difference(known)}
            rare = list(set(chain.from_iterable(cut.values())).difference(known))
            known.update(zip(rare, _encoded(tokenizer, rare)))
            known.update({w: b"".join([known[p] for p in parts]) for w, parts in cut.items()})
            packed = [b"".join([head, *map(known.__getitem__, words)]) for head, words in zip(first, texts)]
            ends = np.cumsum([0, *[len(p) // 4 for p in packed]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(encode, kind).withColumnRenamed("id", id_col)


def token_pieces(definition: str) -> list[bytes]:
    """The bytes that each token id stands for.

    Byte-level vocabularies write a byte as a visible character: itself where
    it is one, else the next unused character from U+0100.
    """
    tokenizer = open_tokenizer(definition)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = {i: token for token, i in tokenizer.get_vocab().items()}
    return [special[i] if i in special else bytes(byte[c] for c in names.get(i, "")) for i in range(max(names) + 1)]


def decode_ids(ids: Column, definition: str) -> Column:
    """The text of an array of token ids; special tokens are written out.

    Pieces can end inside a character, so they are looked up and joined as
    bytes, written as the characters U+0000 to U+00FF until all are in place.
    """
    between = "\u0100"
    pieces = F.split(F.lit(between.join(p.decode("latin-1") for p in token_pieces(definition))), between, -1)
    whole = F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")
    return F.make_valid_utf8(F.encode(whole, "ISO-8859-1").cast("string"))
