"""Loading captured watch files: events to a table, damaged lines to another, and a report of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetops.functions.tokens import allow_repeated_names, whole_json
from fleetops.operators.events import FLAT_FIELDS, event_flatten


def read_captures(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Lines of the capture files in ``folder/day=<date>/``, as a stream ``day, line``."""
    return (spark.readStream.schema("value string, day date").option("lineSep", "\n")
            .option("maxFilesPerTrigger", files_per_batch).text(folder).select("day", F.col("value").alias("line")))


def load_captures(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Load captured lines ``{"type": ..., "object": ...}`` until all files are read.

    Below ``path``, ``events`` gets the flattened events, ``damaged`` the lines
    that are not exactly one JSON value, unchanged, and ``others`` the number
    of the rest.  Each batch has folders of its own, which are written again if
    it is repeated, so a stop loses and doubles nothing.
    """
    allow_repeated_names(lines.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        def store(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch_id}")

        valid = whole_json(F.col("line")).isNotNull()
        store(batch.where(~valid), "damaged")
        # The day travels as the record's number, which flattening keeps.
        records = batch.where(valid).select(F.unix_date("day").cast("long").alias("seq"), F.get_json_object("line", "$.object").alias("object"))
        day = F.date_from_unix_date(F.col("seq").cast("int")).alias("day")
        store(event_flatten(records).select(day, *FLAT_FIELDS), "events")
        is_event = F.coalesce(F.get_json_object("object", "$.kind") == "Event", F.lit(False))
        store(records.where(~is_event).groupBy(day).agg(F.count(F.lit(1)).alias("others")), "others")

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def capture_report(spark: SparkSession, path: str) -> DataFrame:
    """Per day: all lines, damaged ones, events, others, and distinct event ids."""
    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}")

    # Ids are made distinct before they are counted, so a day needs no task of its own.
    ids = stored("events").groupBy("day", "id").agg(F.count(F.lit(1)).alias("events")).withColumn("ids", (F.col("id") != "").cast("int"))
    parts = [ids.select("day", "events", "ids"), stored("others").select("day", "others"), stored("damaged").select("day", F.lit(1).alias("damaged"))]
    counts = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True).groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("damaged", "events", "others", "ids")])
    return counts.select("day", F.expr("damaged + events + others").alias("lines"), "damaged", "events", "others", "ids")
