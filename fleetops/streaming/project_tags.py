"""Development tags for builds that arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.operators.releases import daily_tags

_LAST = "project string, day string, n long, seq long"


class ProjectTags:
    """Tags each micro-batch with the batch job, going on from where each project was.

    ``path`` gets the tags and ``state`` each project's last day, number and
    build, a folder per batch, so a batch that is repeated after a failure
    writes the same again.  No task needs all builds of a project.
    """

    def __init__(self, path: str, state: str) -> None:
        self.path, self.state = path, state

    def __call__(self, builds: DataFrame, batch_id: int) -> None:
        spark = builds.sparkSession
        last = (spark.read.schema(_LAST).parquet(f"{self.state}/batch={batch_id - 1}") if batch_id
                else spark.createDataFrame([], _LAST)).select("project", *[F.col(c).alias(f"last_{c}") for c in ("day", "n", "seq")])
        new = (builds.select("project", "seq", "ts").join(last, "project", "left")
               .where("last_seq is null or seq > last_seq").select("project", "seq", "ts"))
        tagged = (daily_tags(new).withColumn("day", F.substring_index("tag", ".", 1))
                  .withColumn("n", F.substring_index("tag", ".", -1).cast("long")).join(last, "project", "left"))
        # Builds before a project's first change of date go on with its last number.
        changed = tagged.where("day <> last_day").groupBy("project").agg(F.min("seq").alias("changed"))
        goes_on = F.col("last_day").isNotNull() & (F.col("changed").isNull() | (F.col("seq") < F.col("changed")))
        tags = tagged.join(changed, "project", "left").select(
            "project", "seq", "ts", "day", (F.col("n") + F.when(goes_on, F.col("last_n") + 1).otherwise(0)).alias("n"))
        out = f"{self.path}/batch={batch_id}"
        tags.select("project", "seq", "ts", F.concat_ws(".", "day", "n").alias("tag"), "day", "n").write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out).select("project", "day", "n", "seq")
        before = last.select("project", *[F.col(f"last_{c}").alias(c) for c in ("day", "n", "seq")])
        newest = F.max(F.struct("seq", "day", "n")).alias("x")
        (written.unionByName(before).groupBy("project").agg(newest).select("project", "x.day", "x.n", "x.seq")
         .write.mode("overwrite").parquet(f"{self.state}/batch={batch_id}"))
