"""The job's own tables: typed snapshots, rollups, reports, registry, outbox.

A workspace is one folder on shared storage. Jobs that write keep their
tables there, each a Parquet table partitioned by date where the job
replaces whole dates. Without an explicit folder a job takes a new one
under the session's checkpoint directory (``spark.checkpoint.dir``), which
on a cluster names shared storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.session import shared_root

REJECTED_LANDINGS = "rejected_landings"
ROLLUPS = "rollups"
REPORTS = "reports"
REGISTRY = "subscribers"
REGISTRY_STAGING = "registry_staging"
FEED_REJECTS = "feed_rejects"
OUTBOX = "outbox"


@dataclass(frozen=True)
class Workspace:
    """A folder holding the job's tables."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """A new, empty workspace under the session's checkpoint directory."""
        return cls(spark, f"{shared_root(spark)}/cumulus-{label}-{uuid.uuid4().hex}")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, label: str) -> "Workspace":
        return cls(spark, root) if root else cls.fresh(spark, label)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table with its declared schema; a table never written reads as empty."""
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def replace_partitions(self, df: DataFrame, table: str, *partition_cols: str) -> None:
        """Write ``df``, replacing only the partitions it holds rows for.

        Rows are first brought together by partition, so the number of files does
        not grow with the tasks; adaptive execution splits large partitions.
        """
        grouped = df.hint("rebalance", *[F.col(c) for c in partition_cols])
        (grouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(self.path(table)))

    def replace_partition(self, df: DataFrame, table: str, partition_col: str, value) -> None:
        """Write ``df`` as the whole partition of one value, also when it has no rows."""
        part = f"{table}/{partition_col}={value}"
        self.overwrite(df.drop(partition_col).hint("rebalance"), part)

    def replace_all(self, df: DataFrame, table: str, partition_col: str, schema: str | None = None) -> None:
        """Write ``df`` as the whole table; partitions that it has no rows for go.

        With ``schema``, the table's declared one, rows that do not fit it fail the job.
        """
        if schema is not None:
            df = df.to(StructType.fromDDL(schema))
        grouped = df.hint("rebalance", F.col(partition_col))
        (grouped.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(partition_col).parquet(self.path(table)))

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to a table in one write job."""
        df.write.mode("append").parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))
