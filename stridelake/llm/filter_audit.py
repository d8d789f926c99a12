"""What each filter of a cleaning chain removes, for every order the filters could run in.

Four filters look at one document; the fifth removes texts that a document with a
smaller id also has. Documents arrive as a stream of files. The state of each
text is its smallest id so far and the cells (part and outcome of the other filters)
that were counted for it. When a smaller id arrives, those cells are taken
back and counted as copies instead, so the counters are right after every batch and
no document is compared with another.

All orders are then worked out from the counters: how many documents of a part fail
exactly which filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stridelake.session import materialize, scratch_path
from stridelake.streaming.jobs import run_to_end, stream_source

FILTERS = "ABCDE"
#: Bits of a document's flags: one for each filter it fails, then its labels.
COPY, GOOD, TOXIC = 1 << FILTERS.index("E"), 1 << len(FILTERS), 2 << len(FILTERS)
#: Words lie between ASCII white space; case counts.
WORD = r"[^\x20\x09-\x0D]+"
#: Micro-batches that the files are dealt over.
BATCHES = 4

#: Different texts whose states are kept, read and written together.
TEXTS_TOGETHER = 4096

CELL = ["part", "flags"]


def text_flags(text: Column, words: Column) -> Column:
    """Bits of the first four filters that a text fails.

    A: under 50 words. B: under 65 % of them different. C: over 5 % capitals A-Z.
    D: any of ``#$%&*|``.
    """
    n, different = F.size(words), F.size(F.array_distinct(words))
    fails = [n < 50, 100 * different < 65 * n, 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up rows of the same text before they are shuffled.

    Rows above their text's smallest id in the batch are copies whatever comes, so their own ids no longer matter.
    """
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        ends = rows.filter(pc.field("known")).group_by("key").aggregate([("id", "min"), ("id", "max")])
        rows = rows.join(ends, "key")
        copy = pc.and_(rows["known"], pc.fill_null(pc.greater(rows["id"], rows["id_min"]), False))
        rows = rows.set_column(rows.schema.get_field_index("id"), "id", pc.if_else(copy, rows["id_max"], rows["id"]))
        added = rows.group_by(["key", "id", "known", *CELL]).aggregate([("n", "sum")]).rename_columns(["key", "id", "known", *CELL, "n"])
        yield from added.select(batch.schema.names).combine_chunks().to_batches()


def _count_texts(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new rows of some texts, given the rows with the smallest id of each so far."""
    new = pd.concat(frames, ignore_index=True)
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    both = pd.concat((old, new[new.known]), ignore_index=True)
    low = both.groupby("key").id.min()
    beaten = old[old.id > old.key.map(low)]
    copy = new.known & (new.id > new.key.map(low))
    yield pd.concat((
        beaten[CELL].assign(n=-beaten.n),
        beaten[CELL].assign(n=beaten.n, flags=beaten["flags"] | COPY),
        new[[*CELL, "n"]].assign(flags=new["flags"].where(~copy, new["flags"] | COPY)),
    )).groupby(CELL, as_index=False).n.sum()
    firsts = pa.Table.from_pandas(both[both.id == both.key.map(low)].groupby(["key", "id", *CELL], as_index=False).n.sum(), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, firsts.schema) as out:
        out.write_table(firsts)
    state.update((sink.getvalue().to_pybytes(),))


def failure_counts(spark: SparkSession, documents: str, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source",
                   batches: int = BATCHES) -> DataFrame:
    """``part``, ``flags`` and ``n``: documents of a part with exactly these failed filters and labels.

    The state holds about 60 bytes for each different text, in the state store that the session names; one
    that keeps it on disk (RocksDB) is best where that exceeds the executors' memory.
    ``documents`` is a Parquet file or folder, streamed in about ``batches`` micro-batches.
    Null texts are empty, null parts the empty string. Rows without an id are never copies
    and make no other row one; rows that repeat an id and its text don't either. An id with several labels
    counts as good, and as toxic, if any of them says so.
    """
    table, root = spark.read.parquet(documents), scratch_path(spark, "filter-audit")
    groups = table.count() // TEXTS_TOGETHER + 1
    kind = dict(table.dtypes)[doc_id]
    marked = materialize(labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
                         .agg(F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic"))
                         .select("id", (F.col("good") + F.col("toxic")).alias("marks")).where("marks > 0"), "labels")
    rows = (stream_source(spark, documents, table.schema, -(-len(table.inputFiles()) // batches) or None)
            .select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
            .select("id", "part", F.unhex(F.md5("text")).alias("key"), text_flags(F.col("text"), F.col("words")).alias("own"))
            .join(marked, "id", "left")
            .select("key", F.coalesce("id", F.lit(0).cast(kind)).alias("id"), F.col("id").isNotNull().alias("known"), "part",
                    (F.col("own") + F.coalesce("marks", F.lit(0))).alias("flags"), F.lit(1).cast("bigint").alias("n")))
    changes = (rows.mapInArrow(_combine, rows.schema).withColumn("texts", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("texts")
               .applyInPandasWithState(_count_texts, "part string, flags int, n bigint", "firsts binary", "update", GroupStateTimeout.NoTimeout))

    def add(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces its own counts.
        batch.groupBy(*CELL).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    run_to_end(changes, add, f"{root}/checkpoint", "update")
    counts = spark.read.schema("part string, flags int, n bigint").parquet(f"{root}/changes/batch=*")
    return counts.groupBy(*CELL).agg(F.sum("n").alias("n")).where("n != 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` from ``failure_counts``.

    ``kept`` documents pass this step and all before it; of those failing its filter, it has ``removed`` some, and the
    ``redundant`` ones were gone already. ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are labelled ones among the removed. ``shapley`` adds up what the filter removes over all orders.
    """
    steps = [("".join(order), k + 1, 1 << FILTERS.index(f), sum(1 << FILTERS.index(x) for x in order[:k]))
             for order in permutations(FILTERS) for k, f in enumerate(order)]
    plan = F.explode(F.array(*(F.struct(F.lit(o).alias("filter_order"), F.lit(k).alias("step"), F.lit(f).alias("own"), F.lit(b).alias("before")) for o, k, f, b in steps)))
    failed = F.col("flags").bitwiseAND(2 * COPY - 1)
    own, gone = failed.bitwiseAND(F.col("own")) != 0, failed.bitwiseAND(F.col("before")) != 0
    has = lambda bit: F.col("flags").bitwiseAND(bit) != 0
    total = lambda which, name, n=F.col("n"): F.sum(F.when(which, n).otherwise(0)).alias(name)
    orders = len(steps) // len(FILTERS)
    return (counts.select("part", "flags", "n", plan.alias("at")).select("part", "flags", "n", "at.*")
            .groupBy("part", "filter_order", "step")
            .agg(total(~own & ~gone, "kept"), total(own & ~gone, "removed"), total(own & gone, "redundant"), total(failed == F.col("own"), "unique_fails"),
                 total(own & ~gone & has(GOOD), "good_lost"), total(own & ~gone & has(TOXIC), "toxic_lost"),
                 # A filter removes a document in the orders that run it before all others that would.
                 total(own, "shapley", (F.col("n") * orders / F.bit_count(failed)).cast("bigint"))))
