"""Contiguous shards of nearly equal byte size.

Documents are put in order of their id. Each partition's total goes into a small
table whose prefix sums, with the running sum within the partition, place every
document in the corpus; cuts at equal shares of all bytes give the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stridelake.session import materialize

SHARDS = 8


def balanced_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and one for the end), ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards follow the order of ids, and the slots of a shard count from 0 without a
    gap. A document belongs to the shard in which its middle byte falls, so each
    shard is within one document of an equal share. Null text has size 1 and the
    checksum of no bytes. Null ids come first; repeated rows each get a slot.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("bigint").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
        .repartitionByRange(parts, "doc_id", "text_crc32").withColumn("part", F.spark_partition_id()), "sizes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(Window.partitionBy()).alias("all_bytes")))
    within = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    ranked = materialize(
        placed.join(totals, "part")
        .select("doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
                (F.col("rows_before") + F.row_number().over(within) - 1).alias("place")), "places")
    first = ranked.groupBy("shard").agg(F.min("place").alias("first"))
    return ranked.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
