"""Finding passages of test questions in documents with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.session import work_path
from fleetops.sinks.tables import write_table

WINDOW_WORDS = 10
BLOCK_WORDS = 4_000_000  # words of test items in one automaton

# Words are runs of 0-9, a-z and everything outside ASCII, after lower-casing A-Z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BLANKED = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))

_PASSAGE_TYPE = "array<struct<item_id:bigint,first:int,last:int,start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_BLANKED).split()


class PassageFinder:
    """One automaton over the word windows of all items.

    Its letters are whole words, numbered as the items use them, so a text is
    scanned once, one step per word, whatever the number of windows.
    """

    def __init__(self, items: list[tuple[int, str]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(ids[i:i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, owner in owners.items():
            self.automaton.add_word(ids, (len(ids), sorted(owner)))
        self.automaton.make_automaton()
        self.empty = not owners

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words, and the passages: stretches that windows of an item cover."""
        words = words_of(text)
        if self.empty or not words:
            return len(words), []
        get, reach = self.numbers.get, {}
        found = []
        for last, (n, items) in self.automaton.iter(tuple(get(w, 0) for w in words)):
            for item in items:
                first = last - n + 1
                if item in reach and first <= reach[item]["last"] + 1 and first >= reach[item]["first"]:
                    reach[item]["last"] = last
                elif item in reach and first < reach[item]["first"]:
                    reach[item] |= {"first": first, "last": last}
                else:
                    reach[item] = {"item_id": item, "first": first, "last": last}
                    found.append(reach[item])
        if found:
            at = [m.span() for m in _WORD.finditer(text)]
            for x in found:
                x |= {"start": at[x["first"]][0], "end": at[x["last"]][1]}
        return len(words), found


_PASSAGES = pa.list_(pa.struct([("item_id", pa.int64()), *((c, pa.int32()) for c in ("first", "last", "start", "end"))]))


def _scan(block: list[tuple[int, str]], window: int, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(block, window)
        for batch in batches:
            found = [finder.find(t.as_py()) for t in batch.column("text")]
            passages = [old + new for old, (_, new) in zip(batch.column("passages").to_pylist(), found)]
            own = {"id": batch.column("id"), "n_words": pa.array([n for n, _ in found], pa.int64()),
                   "passages": pa.array(passages, _PASSAGES)}
            yield pa.RecordBatch.from_pydict(own | ({"text": batch.column("text")} if keep_text else {}))
    return scan


def item_blocks(items: DataFrame, most_words: int = BLOCK_WORDS) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks whose automata have about a bounded size, read one at a time."""
    rows = items.select("item_id", F.col("text").cast("string").alias("text"))
    words = rows.agg(F.sum(F.regexp_count("text", F.lit(_WORD.pattern)))).first()[0] or 0
    blocks = 1 + words // most_words
    for i in range(blocks):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where documents repeat ``items`` (``item_id, text``), one row per document.

    An item is searched by its windows of ``window`` consecutive words; an
    item of fewer words is one window and an item without words is never
    found.  ``passages`` lists the item, its first and last word in the
    document and the place in the original text (code points, end exclusive);
    ``n_words`` counts the document's words.

    Items of more than about ``block_words`` words are searched in blocks, one
    pass over the documents for each, and only one block is in memory.  Every
    row has a result of its own, also if its id is missing or repeated.  Null
    texts have no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.array().cast(_PASSAGE_TYPE).alias("passages"))
    kind = f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, passages {_PASSAGE_TYPE}"
    last = None
    for block in item_blocks(items, block_words):
        if last:
            rows = write_table(rows.mapInArrow(_scan(last, window, True), f"{kind}, text string"),
                               work_path(docs.sparkSession, "passages"))
        last = block
    return rows.mapInArrow(_scan(last, window, False), kind).withColumnRenamed("id", id_col)


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                     block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` in whose texts ``find_passages`` would find nothing, filtered as they are scanned."""
    last = None
    for block in item_blocks(items, block_words):
        if last:
            docs = write_table(docs.where(~_repeats(last, window)(F.col(text_col).cast("string"))),
                               work_path(docs.sparkSession, "clean"))
        last = block
    return docs.where(~_repeats(last, window)(F.col(text_col).cast("string")))


def _repeats(block: list[tuple[int, str]], window: int):
    @F.arrow_udf("boolean")
    def repeats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PassageFinder(block, window)
        for texts in batches:
            yield pa.array([bool(finder.find(t.as_py())[1]) for t in texts], pa.bool_())
    return repeats
