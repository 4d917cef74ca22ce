"""Ready-made corpus jobs over a folder of tables, with the standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm import (bpe, chat, collocations, decontamination, exact_dedup, lm_scoring, near_dedup, quality, search,
                          secrets, sharding, toxicity)

SHARDS = 8
TOXIC = 0.3  # documents that score this much are toxic
POOR = 0.3   # documents that score less are of poor quality
TOKENIZER = "byte_bpe_50k.json"  # in the folder that TOKENIZER_DIR names


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in eight shards with equal row counts and the corpus's mixture of sources."""
    dealt = sharding.mixed_shards(_table(spark, tables, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what a reader of the formatted text gets back."""
    template = chat.ChatTemplate()
    done = chat.format_conversations(turns, template)
    lost = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")
    read = done.select("conv_id", "order_fault", F.length("formatted").cast("long").alias("formatted_chars"),
                       lost.alias("lost"), chat.read_formatted(F.col("formatted"), template).alias("read"))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("read").cast("long").alias("n_turns"), _sha256(told).alias("turns_sha256"),
                       F.length("lost").cast("long").alias("loss_chars"), _sha256(F.col("lost")).alias("loss_sha256"),
                       "formatted_chars", "order_fault")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in documents: counts of the general kinds, a digest and all spans."""
    found = secrets.find_secrets(_table(spark, tables, "documents"))
    base = ("assign", "access", "hex")

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, base),
                        _sha256(told(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats ten-word passages of benchmark items."""
    found = decontamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    # Passages of several items can overlap: count each word once, walking them in order.
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("hit"))
    hit = F.aggregate(
        F.array_sort(F.transform("passages", lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last")))), start,
        lambda s, p: F.struct(F.greatest(s["last"], p["last"]).alias("last"),
                              (s["hit"] + F.greatest(F.lit(0), p["last"] - F.greatest(s["last"], p["first"] - 1)))
                              .alias("hit")), lambda s: s["hit"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        _sha256(F.array_join(items, ",")).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of documents, with digests of their ids and of the decoded ids."""
    definition = bpe.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    encoded = bpe.encode_documents(_table(spark, tables, "documents"), definition)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          _sha256(bpe.decode_ids(F.col("ids"), definition)).alias("decoded_sha256"))


def document_lm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much more a document looks like well-written ones than like the whole corpus."""
    good = _table(spark, tables, "labels").where("quality = 1").select("doc_id")
    return lm_scoring.score_documents(_table(spark, tables, "documents"), good)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model learned from the labels outside the held-out quarter."""
    return toxicity.train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, from 0 to 1."""
    docs = _table(spark, tables, "documents")
    model = toxicity_model(docs, _table(spark, tables, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, from 0 to 1, learned from the labels outside the held-out fifth."""
    docs = _table(spark, tables, "documents")
    kept_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train_quality(docs, _table(spark, tables, "labels").where(~kept_back))
    scored = docs.select("doc_id", kept_back.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= POOR).cast("int"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that each benchmark item finds."""
    return search.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return collocations.mine_phrases(_table(spark, tables, "documents"))
