"""Tables that last between runs and are replaced athlete by athlete.

Athletes are dealt over a fixed number of buckets. A write adds a *generation*: the
whole new content of the buckets that its athletes are in, and a list of where each
bucket's rows now are. So nothing is rewritten in place, a reader opens one list
however many writes there were, and a reader or writer of some athletes opens only
their buckets. One job at a time may write to a store.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stridelake.sources.stores import file_system, path_exists

_MANIFEST = "_generation.json"


def files_digest(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A digest that changes with any file under ``paths`` (name, size or time of change) and with ``settings``."""
    found = []
    for path in paths:
        fs, p = file_system(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr((sorted(found), settings)).encode()).hexdigest()


class AthleteStore:
    """Rows with an ``athlete_id`` in the folder ``root``; ``buckets`` counts only when the store is new."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if newest := self.generations()[-1:]:
            self.buckets = self.manifest(newest[0])["buckets"]

    def generations(self) -> list[int]:
        fs, p = file_system(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n[4:]) for n in names if n.startswith("gen="))

    def manifest(self, generation: int) -> dict:
        fs, p = file_system(self.spark, f"{self.root}/gen={generation}/{_MANIFEST}")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def made_from(self) -> str | None:
        """The ``inputs`` that the store's whole content was written with, if nothing was written since."""
        newest = self.generations()[-1:]
        return self.manifest(newest[0])["inputs"] if newest else None

    def last_tag(self) -> str | None:
        """The tag of the last write."""
        newest = self.generations()[-1:]
        return self.manifest(newest[0])["tag"] if newest else None

    def has_tag(self, tag: str) -> bool:
        """Whether a write with this tag has been made."""
        return any(self.manifest(g)["tag"] == tag for g in reversed(self.generations()))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("athlete_id"), F.lit(self.buckets)).cast("int")

    def _touched(self, athletes: DataFrame) -> list[int]:
        return sorted(r.bucket for r in athletes.select(self.bucket().alias("bucket")).distinct().collect())

    def read(self, athletes: DataFrame | None = None) -> DataFrame | None:
        """All rows, or those of ``athletes`` from their buckets alone; None while nothing was written."""
        rows = self._read_buckets(None if athletes is None else self._touched(athletes))
        return rows if rows is None or athletes is None else rows.join(athletes.select("athlete_id").distinct(), "athlete_id", "left_semi")

    def _read_buckets(self, wanted: list[int] | None) -> DataFrame | None:
        newest = self.generations()[-1:]
        if not newest:
            return None
        facts = self.manifest(newest[0])
        schema = StructType.fromJson(facts["schema"])
        paths = [f"{self.root}/gen={generation}/bucket={b}" for b, generation in facts["where"].items() if wanted is None or int(b) in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame, athletes: DataFrame | None = None, inputs: str | None = None, tag: str | None = None) -> DataFrame:
        """Puts ``rows`` in the place of all rows of ``athletes`` and returns the store's rows of these.

        ``athletes`` are those in ``rows`` unless given; one without new rows disappears. With ``inputs``, a
        digest of what the rows were made from, they become the whole content of the store.
        """
        staged = f"{self.root}/_incoming/{uuid.uuid4().hex}"
        covers = list(range(self.buckets)) if inputs else self._touched(rows if athletes is None else athletes)
        schema, new = rows.schema, rows
        old = None if inputs else self._read_buckets(covers)
        if old is not None:
            gone = (rows if athletes is None else athletes).select("athlete_id").distinct()
            new = old.join(gone, "athlete_id", "left_anti").unionByName(rows)
        new.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(staged)
        fs, p = file_system(self.spark, staged)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        before = self.generations()[-1:]
        generation = before[0] + 1 if before else 0
        where = {b: g for b, g in self.manifest(before[0])["where"].items() if int(b) not in covers} if before else {}
        where |= {n[7:]: generation for n in names if n.startswith("bucket=")}
        facts = {"buckets": self.buckets, "where": where, "inputs": inputs, "tag": tag, "schema": schema.jsonValue()}
        out = fs.create(file_system(self.spark, f"{staged}/{_MANIFEST}")[1])
        out.writeBytes(json.dumps(facts))
        out.close()
        target = f"{self.root}/gen={generation}"
        if path_exists(self.spark, target) or not fs.rename(p, file_system(self.spark, target)[1]):
            raise RuntimeError(f"another job wrote to {self.root} at the same time")
        return self.read(athletes)
