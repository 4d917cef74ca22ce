"""Connected groups of linked rows, by union-find inside tasks and star joins between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.session import work_path
from fleetops.sinks.tables import write_table


LINKS_PER_TASK = 1_000_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one task: each id with the smallest one it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in parent]
    pairs = [p for p in pairs if p[0] != p[1]]
    yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["id", "low"])


def connected(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``links`` but the smallest of each component.

    ``links`` has two columns of long ids, in any order.  Tasks first reduce up
    to about ``LINKS_PER_TASK`` links each to trees.  While trees of different
    tasks meet, every id passes its smallest neighbour on to its larger ones
    and then to its smaller ones, until all of a component point at its
    smallest id.  Ids and links stay on the executors; an id with very many
    links is split like any skewed join key.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        return write_table(edges, work_path(spark, "trees"))

    tasks = 1 + links.count() // LINKS_PER_TASK
    edges = stored(links.coalesce(tasks).mapInArrow(_forest, "id long, low long"))
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("to"))
        wide = stored(both.join(least, "id").where("low > id")
                      .select(F.col("low").alias("id"), F.col("to").alias("low")).distinct())
        least = wide.groupBy("id").agg(F.min("low").alias("to"))
        passed = F.when(F.col("low") == F.col("to"), F.col("id")).otherwise(F.col("low"))
        edges = stored(wide.join(least, "id").select(passed.alias("id"), F.col("to").alias("low")).distinct())
    return edges.select("id", F.col("low").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether every id points at one other, which itself points nowhere."""
    ends = edges.select("id", F.lit(1).alias("out")).unionByName(
        edges.select(F.col("low").alias("id"), F.lit(0).alias("out")).distinct())
    return (ends.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("out").alias("out"))
            .where("out > 0 and n > 1").isEmpty())
