"""Positions within groups that never gather a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.session import checkpoint_root


def positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
              name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group, in order.

    Equivalent to ``row_number()`` over ``partitionBy(group).orderBy(order)``
    for a total order, but computed from a global range-partitioned sort:
    a group larger than a task is spread over several sorted partitions.
    Each partition's rows carry consecutive ids; a small table of per
    (group, partition) counts gives every partition's offset in the group.
    """
    checkpoint_root(df.sparkSession)
    # Partition ids and row ids are only meaningful for one execution of the
    # sort, and both the per-partition counts and the final rows read them:
    # the stamped rows are stored once (reliable checkpoint, lineage cut) so
    # every reader, and every retried task, sees the same ids.
    ordered = (df.orderBy(*[F.col(c) for c in group_cols], *order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    stats = ordered.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.min("_rid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(stats.drop("_n"), [*group_cols, "_pid"], "inner")
    return joined.withColumn(name, (F.col("_off") + F.col("_rid") - F.col("_first") + 1)
                             .cast("long")).drop("_pid", "_rid", "_first", "_off")
