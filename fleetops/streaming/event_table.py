"""The current state of keyed events, kept as plain appended Parquet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.operators.events import newest_rows

STORE_SCHEMA = ("id string, timestamp bigint, namespace string, kind string, name string, reason string, "
                "type string, message string, last_seq bigint")


class EventTable:
    """Rows below ``root``, of which each id's highest ``last_seq`` is current.

    Batches are appended to the newest folder of rows.  ``rewrite`` now and
    then stores only the current rows in a new folder, and ``replace`` does so
    with rows computed elsewhere; a folder counts once it is complete.  One
    writer at a time is assumed.  Appending rows again changes nothing.
    Older folders are left for whoever looks after the storage to remove.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _newest(self) -> tuple[int, int]:
        """How often the rows were replaced, and rewritten since then."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/rows/*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done) or []
        return max((tuple(map(int, f.getPath().getParent().getName().split("-"))) for f in found), default=(0, 0))

    def _folder(self, replaced: int, rewritten: int) -> str:
        return f"{self.root}/rows/{replaced}-{rewritten}"

    def current(self) -> DataFrame:
        """One row per id."""
        if self._newest() == (0, 0):
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return newest_rows(self.spark.read.schema(STORE_SCHEMA).parquet(self._folder(*self._newest())))

    def append(self, rows: DataFrame) -> None:
        """Add the rows of a batch."""
        replaced, rewritten = self._newest()
        rows.write.mode("append").parquet(self._folder(replaced, max(1, rewritten)))

    def rewrite(self) -> None:
        """Keep only the current rows, so that reading stays cheap."""
        replaced, rewritten = self._newest()
        self.current().write.mode("overwrite").parquet(self._folder(replaced, rewritten + 1))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table; the stream that feeds it starts afresh."""
        rows.write.mode("overwrite").parquet(self._folder(self._newest()[0] + 1, 1))

    def checkpoint_path(self) -> str:
        """Checkpoint folder of the stream that feeds the rows since they were last replaced."""
        return f"{self.root}/checkpoints/{self._newest()[0]}"
