"""The ids of a Parquet table in buckets, so that a merge finds them where they lie.

A merge compares the ids of a batch with all stored ids.  Here those ids are a
narrow table of their own, bucketed by id: only the batch is dealt by its ids,
and each task reads the bucket that it needs.

The table itself stays the only truth.  The index notes which of the table's
files it has read, and reads those that were added since before every merge, so
a load that stopped halfway or rows that another job appended don't spoil it.  If a noted file
is gone, the table was rewritten, and the next index is built beside the old one.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import list_names, path_exists


class IdIndex:
    """The values of ``column`` in the Parquet folder ``table_path``; they may be listed more than once.

    A new index gets as many buckets as the session has shuffle partitions.
    """

    def __init__(self, spark: SparkSession, table_path: str, column: str = "unique_id"):
        self.spark, self.column = spark, column
        self.table_path, self.root = table_path, f"{table_path}.__ids"

    def read(self) -> DataFrame:
        """All ids of the table as it is now, bucketed."""
        # Spark's own listing of the table; the names are few beside the rows.
        files = set(self.spark.read.schema(f"{self.column} string").parquet(self.table_path).inputFiles())
        versions = sorted(list_names(self.spark, self.root))
        version, known = (versions[-1], self._known(versions[-1])) if versions else ("", set())
        if not version or not known <= files:
            version = f"{len(versions):06d}-{self.spark.conf.get('spark.sql.shuffle.partitions')}"
            known = set()
        name = self._register(version)
        added = sorted(files - known)
        if added:
            ids = self.spark.read.schema(f"{self.column} string").parquet(*added)
            ids.repartition(self._buckets(version), self.column).write.insertInto(name)
            # Noted last: ids that a stopped run added are merely added again.
            (self.spark.createDataFrame([(file,) for file in added], "file string").coalesce(1)
             .write.mode("append").parquet(f"{self.root}/{version}/files"))
        return self.spark.table(name)

    def _known(self, version: str) -> set[str]:
        noted = f"{self.root}/{version}/files"
        if not path_exists(self.spark, noted):
            return set()
        return {row["file"] for row in self.spark.read.schema("file string").parquet(noted).collect()}

    @staticmethod
    def _buckets(version: str) -> int:
        return int(version.split("-")[1])

    def _register(self, version: str) -> str:
        """Make the bucketed folder known to this session's catalogue, and return its name there."""
        folder = f"{self.root}/{version}/ids"
        name = "tidewatch_ids_" + blake2b(folder.encode(), digest_size=12).hexdigest()
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({self.column} STRING) USING parquet
            CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self._buckets(version)} BUCKETS
            LOCATION '{place}'""")
        self.spark.catalog.refreshTable(name)
        return name
