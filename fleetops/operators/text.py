"""Corpus text work: byte-width chunks of every document's lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.functions.decoders import chunk_udf


def ascii_chunks(text: Column, width: int) -> Column:
    """Chunks of an ASCII-only text: each line cut every ``width`` characters.

    For ASCII text one character is one byte, so the byte rule becomes a
    fixed character count; '(?s)' lets '.' match every character, '\\r'
    included.
    """
    lines = F.filter(F.split(text, "\n", -1), lambda line: line != "")
    return F.flatten(F.transform(
        lines, lambda line: F.regexp_extract_all(line, F.lit(f"(?s).{{1,{width}}}"), 0)))


def text_chunks(docs: DataFrame, width: int = 50) -> DataFrame:
    """Chunks of each document's lines, numbered from 1 in text order.

    Each document stays one row and is cut whole inside its task, so no
    shuffle is needed, and the documents are read once.  ASCII-only texts
    are cut by Spark expressions; only the others are handed to an
    Arrow-batched Python helper (ASCII rows send it a null instead of their
    text).  The chunks are then exploded back into rows with their position.
    """
    if width < 1:
        raise ValueError("width must be at least 1 byte")
    cut = chunk_udf(width)
    present = docs.where(F.col("text").isNotNull()).select(
        "doc_id", "text", F.col("text").rlike(r"\A\p{ASCII}*\z").alias("_ascii"))
    wide = present.withColumn("_wide", cut(F.when(~F.col("_ascii"), F.col("text"))))
    chunks = F.when(F.col("_ascii"), ascii_chunks(F.col("text"), width)).otherwise(F.col("_wide"))
    # The outer form keeps Spark from adding a "non-empty array" filter that
    # would compute every document's chunks a second time; documents without
    # chunks give one null row, dropped here.
    return (wide.select("doc_id", F.posexplode_outer(chunks).alias("i", "chunk"))
            .where(F.col("chunk").isNotNull())
            .select("doc_id", (F.col("i") + 1).cast("long").alias("pos"), "chunk"))
