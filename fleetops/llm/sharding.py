"""Dealing documents to shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.functions.ranking import positions
from fleetops.session import work_path
from fleetops.sinks.tables import write_table


def mixed_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``shard`` and ``slot`` of every document, with its size and checksum.

    Within each source the documents are shuffled by a seeded hash of their
    id and get the fractional rank ``(i - 1/2) / n``.  Sorted by that rank the
    sources interleave in proportion, and cutting the order into equal runs
    gives shards whose sizes differ by one row at most and whose share of
    every source is that of the corpus, to within a row or two.  ``slot`` is
    the place within the shard, from 0.

    Ranks come from range-partitioned sorts of small rows, so one source may
    hold any share of the corpus.  A null source is a source of its own.  Rows
    that repeat an id are dealt separately; equal texts are not kept together.
    ``size`` is the UTF-8 length plus 1 (1 for null), ``text_crc32`` its checksum.
    """
    data = F.coalesce(F.col(text_col), F.lit(""))
    stratum = F.when(F.col(source_col).isNull(), F.lit("-")).otherwise(
        F.concat(F.lit("+"), F.col(source_col).cast("string")))
    rows = write_table(docs.select(
        F.col(id_col).alias("id"), stratum.alias("stratum"),
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_crc32")), work_path(docs.sparkSession, "shard-rows"))
    totals = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
    ranked = (positions(rows, ["stratum"], ["draw", "id"], "rank").join(totals, "stratum")
              .withColumn("place", (F.col("rank") - 0.5) / F.col("n")))
    ordered = positions(ranked.select("id", "size", "text_crc32", "stratum", "place"), [],
                        ["place", "stratum", "id"], "pos")
    total = max(1, rows.count())
    return (ordered.withColumn("shard", F.expr(f"int((pos - 1) * {shards} div {total})"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    F.expr(f"pos - 1 - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")))
