"""Plan tables: write once, read back, so later steps start from stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored rows.

    Reading the stored table back cuts the lineage: a lost executor later
    recomputes from these files instead of re-running the whole job, and
    every consumer of a plan sees exactly the rows that were written.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)
