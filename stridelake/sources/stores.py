"""Keyed stores on plain Parquet: versioned upserts with replay-safe batches.

A store is a folder of immutable batch partitions (``batch=<id>``). Upserting
a batch writes only that batch's rows as a new partition; it never rewrites a
partition that readers may be reading. The store's current rows are, per key,
the version with the greatest ordering columns over all partitions, so a
batch applied twice, or batches replayed out of order, leave the result
unchanged. The cost of a batch is proportional to the batch, not the store.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stridelake.sources.activities import latest_per_key


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


class KeyedStore:
    """Rows keyed by ``keys``; the version greatest in ``order`` wins."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.order = order

    def _batch_path(self, batch_id) -> str:
        return f"{self.root}/batch={batch_id}"

    def has_batch(self, batch_id) -> bool:
        return path_exists(self.spark, self._batch_path(batch_id))

    def _incoming(self) -> str:
        # Folders starting with an underscore are invisible to readers of the store.
        return f"{self.root}/_incoming/{uuid.uuid4().hex}"

    def _publish(self, staged: str, name: str) -> bool:
        """Move a fully written batch folder into the store; an existing batch wins."""
        fs, src = file_system(self.spark, staged)
        jvm = self.spark.sparkContext._jvm
        dest = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if fs.exists(dest):
            fs.delete(src, True)
            return False
        return bool(fs.rename(src, dest))

    def upsert(self, rows: DataFrame, batch_id) -> bool:
        """Write ``rows`` as batch ``batch_id``; a batch already written is a no-op (returns False).

        The batch is written aside and renamed into place, so readers see it
        whole or not at all.
        """
        if self.has_batch(batch_id):
            return False
        fs, root = file_system(self.spark, self.root)
        fs.mkdirs(root)
        staged = self._incoming()
        rows.write.parquet(staged)
        return self._publish(staged, f"batch={batch_id}")

    def upsert_partitioned(self, rows: DataFrame, batch_col: str) -> None:
        """Add many batches in one job, one partition per value of ``batch_col``.

        Versions already stored are left out, so a load that is repeated adds
        nothing and later records of a batch already written are added to it.
        """
        todo = rows.withColumnRenamed(batch_col, "batch")
        log = self.log()
        if log is not None:
            known = log.select(*[F.col(c).alias(f"_known_{c}") for c in self.keys + self.order]).distinct()
            same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in self.keys + self.order]
            todo = todo.join(known, reduce(and_, same), "left_anti")
        todo.repartition("batch").write.mode("append").partitionBy("batch").parquet(self.root)

    def batches(self) -> list:
        if not path_exists(self.spark, self.root):
            return []
        fs, p = file_system(self.spark, self.root)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch="):
                out.append(name.split("=", 1)[1])
        return sorted(out)

    def log(self) -> DataFrame | None:
        """Every stored version with its ``batch``; None while the store is empty."""
        if not self.batches():
            return None
        try:
            return self.spark.read.option("basePath", self.root).parquet(self.root)
        except AnalysisException:
            return None

    def current(self, upto=None) -> DataFrame | None:
        """The winning version of each key, over batches up to ``upto`` when given."""
        log = self.log()
        if log is None:
            return None
        if upto is not None:
            log = log.filter(F.col("batch") <= F.lit(upto))
        return latest_per_key(log.drop("batch"), self.keys, self.order)
