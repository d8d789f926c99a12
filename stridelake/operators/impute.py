"""k-nearest-neighbour gap filling within each athlete's runs.

Only runs with gaps look for neighbours. An athlete's runs are cut into blocks of similar
distance, and each run first looks in its own block. Two runs are never nearer to each other than
their distances differ, so the fifth-best neighbour found there tells which other blocks can
hold a nearer one; only those are searched as well. The result is that of comparing all
runs, while the work for an athlete grows little faster than their runs and is spread over tasks.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.session import materialize

IMPUTE_COLUMNS = ["average_heartrate", "max_heartrate", "average_cadence", "pace_min_per_km",
                  "moving_time", "distance", "total_elevation_gain"]
NEIGHBOURS = 5
MIN_COLUMNS = 3
#: Runs of an athlete that are compared at once, and the most blocks an athlete's runs are cut into.
BLOCK_ROWS = 2000
MAX_BLOCKS = 1024
#: The block of runs without a distance, which can be near to any other.
NO_DISTANCE = -1
#: About how many runs are handed to Python at once: those of several small athletes or blocks.
ROWS_TOGETHER = 8000
#: Pairs of runs that a task compares at once.
PAIRS_AT_ONCE = 1 << 20
_FOUND = "athlete_id string, r_id bigint, col string, dist double, d_id bigint, value double"
_FOUND_FIELDS = [("athlete_id", pa.string()), ("r_id", pa.int64()), ("col", pa.string()), ("dist", pa.float64()),
                 ("d_id", pa.int64()), ("value", pa.float64())]


def with_blocks(eligible: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``eligible`` with ``block``, a range of distance, and ``_blocks``: whether the athlete has several.

    Athletes with up to ``block_rows`` runs have one.
    """
    many = eligible.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > block_rows)
    shares = [i / MAX_BLOCKS for i in range(1, MAX_BLOCKS)]
    cuts = (eligible.join(many, "athlete_id").groupBy("athlete_id", "_n")
            .agg(F.percentile_approx("distance", shares, 4 * MAX_BLOCKS).alias("_all")))
    step = F.greatest(F.floor(F.lit(MAX_BLOCKS * block_rows) / F.col("_n")), F.lit(1)).cast("int")
    cuts = cuts.select("athlete_id", F.array_distinct(F.filter("_all", lambda x, i: (i + 1) % step == 0)).alias("_cuts"))
    block = (F.when(F.col("_cuts").isNull(), 0).when(F.col("distance").isNull(), NO_DISTANCE)
             .otherwise(F.size(F.filter("_cuts", lambda c: c < F.col("distance")))))
    return eligible.join(cuts, "athlete_id", "left").withColumns({"block": block.cast("int"), "_blocks": F.col("_cuts").isNotNull()}).drop("_cuts")


def _nearest(far: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` smallest numbers of each row, in order; of equal ones the first. NaN is left out."""
    worst = np.partition(far, k - 1, axis=1)[:, k - 1] if far.shape[1] > k else np.full(len(far), np.nan)
    row, column = np.nonzero(far <= np.where(np.isnan(worst), np.inf, worst)[:, None])
    order = np.lexsort((far[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(row.size) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _by_block(table: pa.Table) -> tuple[pa.Table, dict[tuple, slice]]:
    """The rows ordered by athlete, block and id, and where those of each athlete's block are."""
    table = table.sort_by([(c, "ascending") for c in ("athlete_id", "block", "activity_id")])
    places, start = {}, 0
    for key, rows in groupby(zip(table["athlete_id"].to_pylist(), table["block"].to_pylist())):
        end = start + sum(1 for _ in rows)
        places[key], start = slice(start, end), end
    return table, places


def _neighbours(k_neighbours: int):
    """For each gap of the receivers, the nearest of the donors in the same athlete's block that have a value there."""
    schema = pa.schema(_FOUND_FIELDS)
    numbers = lambda table: np.stack([table[c].to_numpy() for c in IMPUTE_COLUMNS])

    def search(receivers: pa.Table, donors: pa.Table) -> pa.Table:
        (receivers, wanted), (donors, places) = _by_block(receivers), _by_block(donors)
        all_ids, r_ids = donors["activity_id"].to_numpy(), receivers["activity_id"].to_numpy()
        all_have, own, k = numbers(donors), numbers(receivers), receivers["_k"].to_numpy()
        gaps = [receivers[f"gap_{c}"].to_numpy() for c in IMPUTE_COLUMNS]
        found = []
        for block, asking in wanted.items():
            if block not in places:
                continue
            ids, have = all_ids[places[block]], all_have[:, places[block]]
            has = ~np.isnan(have)
            step = max(PAIRS_AT_ONCE // len(ids), 1)
            for a in range(asking.start, asking.stop, step):
                part = slice(a, min(a + step, asking.stop))
                total, shared = np.zeros((part.stop - a, len(ids))), np.zeros((part.stop - a, len(ids)), np.int8)
                for c in range(len(IMPUTE_COLUMNS)):
                    square = (own[c, part, None] - have[c]) ** 2
                    both = ~np.isnan(square)
                    square[~both] = 0
                    shared += both
                    total += square
                with np.errstate(divide="ignore", invalid="ignore"):
                    far = np.sqrt(k[part, None] / shared * total)
                far[(shared == 0) | (r_ids[part, None] == ids)] = np.nan
                for c in range(len(IMPUTE_COLUMNS)):
                    rows = np.flatnonzero(gaps[c][part])
                    if rows.size:
                        able = np.flatnonzero(has[c])
                        r, d = _nearest(far[np.ix_(rows, able)], k_neighbours)
                        r, d = rows[r], able[d]
                        found.append((a + r, np.full(r.size, c), far[r, d], ids[d], have[c, d]))
        if not found:
            return schema.empty_table()
        r, column, *rest = map(np.concatenate, zip(*found))
        asked = receivers.select(["athlete_id", "activity_id"]).take(pa.array(r))
        return pa.table([*asked.columns, pa.array(IMPUTE_COLUMNS).take(pa.array(column)), *map(pa.array, rest)], schema=schema)

    return search


def nearest_donors(eligible: DataFrame, receivers: DataFrame, k_neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest donors of every gap: athlete, receiver, column, distance, donor and its value.

    ``eligible`` and ``receivers`` have blocks; receivers also have ``_k`` and a flag for each gap.
    """
    key, run = ["athlete_id", "block"], ["athlete_id", "activity_id"]
    donors = eligible.select(*key, "activity_id", *IMPUTE_COLUMNS)
    # Most athletes have few runs, and handing each to Python alone would take longer than the search.
    together = F.pmod(F.xxhash64(*key), F.lit(-(-eligible.count() // ROWS_TOGETHER) or 1)).alias("_together")

    def search(wanted: DataFrame, among: DataFrame) -> DataFrame:
        # Both come from one table; renaming a side tells Spark its columns apart.
        return wanted.groupBy(together).cogroup(among.toDF(*among.columns).groupBy(together)).applyInArrow(_neighbours(k_neighbours), _FOUND)

    first = materialize(search(receivers, donors), "neighbours")
    # A receiver is settled within reach of its worst neighbour; without enough neighbours any donor may count.
    reach = (first.groupBy("athlete_id", F.col("r_id").alias("activity_id"), "col").agg(F.count(F.lit(1)).alias("_n"), F.max("dist").alias("_far"))
             .groupBy(*run).agg(F.sum((F.col("_n") >= k_neighbours).cast("int")).alias("_full"), F.max("_far").alias("_far")))
    blocks = eligible.filter("_blocks").groupBy(*key).agg(F.min("distance").alias("_low"), F.max("distance").alias("_high"))
    full = F.coalesce(F.col("_full") == sum(F.col(f"gap_{c}").cast("int") for c in IMPUTE_COLUMNS), F.lit(False))
    # Computed distances may be off in their last digits.
    far = F.col("_far") * (1 + 1e-9)
    near = F.coalesce((F.col("_low") <= F.col("distance") + far) & (F.col("_high") >= F.col("distance") - far), F.lit(True))
    more = (receivers.filter("_blocks").withColumnRenamed("block", "_own").join(reach, run, "left").join(blocks, "athlete_id")
            .filter((F.col("block") != F.col("_own")) & (~full | near)).select(*receivers.columns))
    found = first.unionByName(search(more, eligible.filter("_blocks").select(*donors.columns)))
    rank = F.row_number().over(Window.partitionBy("athlete_id", "r_id", "col").orderBy("dist", "d_id"))
    return found.withColumn("_rank", rank).filter(F.col("_rank") <= k_neighbours).drop("_rank")


def _flag(c: str) -> str:
    return f"_in_{c}"


def knn_impute(df: DataFrame, k_neighbours: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fill gaps of the seven imputation columns from the athlete's nearest eligible runs.

    Per athlete, C holds the columns with any value; with fewer than three,
    nothing changes. Eligible rows have under half of C null. Columns null in
    every eligible row are left out (k counts the rest). The distance between
    two eligible rows is sqrt(k/s * sum of squared differences) over the s
    columns both have, unscaled. A gap takes the plain mean of the column over
    the nearest donors having it (ties by lower activity id), else the mean
    over eligible rows. Known values never change; the imputed columns are
    doubles.
    """
    cols = IMPUTE_COLUMNS
    base = df.withColumns({c: F.col(c).cast("double") for c in cols})

    # Per-athlete facts come from windows over one athlete partitioning, so the
    # receiver and donor sides below reuse the same exchange.
    athlete = Window.partitionBy("athlete_id")
    rows = base.select("athlete_id", "activity_id", *cols).withColumns(
        {_flag(c): F.max(F.col(c).isNotNull().cast("int")).over(athlete) for c in cols})
    rows = rows.withColumn("_n_c", sum(F.col(_flag(c)) for c in cols))
    nulls_in_c = sum(F.when((F.col(_flag(c)) == 1) & F.col(c).isNull(), 1).otherwise(0) for c in cols)
    rows = rows.filter((F.col("_n_c") >= MIN_COLUMNS) & (nulls_in_c * 2 < F.col("_n_c")))

    # Over eligible rows: columns kept (some value), k, and eligible means.
    eligible = rows.select("athlete_id", "activity_id", *cols).withColumns(
        {**{f"_keep_{c}": F.max(F.col(c).isNotNull().cast("int")).over(athlete) for c in cols},
         **{f"_mean_{c}": F.avg(c).over(athlete) for c in cols}})
    eligible = eligible.withColumn("_k", sum(F.col(f"_keep_{c}") for c in cols).cast("double"))

    eligible = materialize(with_blocks(eligible, block_rows), "eligible")
    gap = {c: (F.col(f"_keep_{c}") == 1) & F.col(c).isNull() for c in cols}
    receivers = eligible.filter(F.greatest(*[gap[c] for c in cols])).withColumns({f"gap_{c}": gap[c] for c in cols})
    wanted = receivers.select("athlete_id", "block", "_blocks", "activity_id", "_k", *cols, *[f"gap_{c}" for c in cols])
    nearest = nearest_donors(eligible, wanted, k_neighbours)
    means = nearest.groupBy("athlete_id", "r_id").agg(
        *[F.avg(F.when(F.col("col") == c, F.col("value"))).alias(f"_knn_{c}") for c in cols])

    fills = (receivers.select("athlete_id", F.col("activity_id").alias("r_id"),
                              *[F.col(f"_mean_{c}") for c in cols],
                              *[f"gap_{c}" for c in cols])
             .join(means, ["athlete_id", "r_id"], "left")
             .select("athlete_id", F.col("r_id").alias("activity_id"),
                     *[F.when(F.col(f"gap_{c}"), F.coalesce(f"_knn_{c}", f"_mean_{c}")).alias(f"_fill_{c}")
                       for c in cols]))
    out = base.join(fills, ["athlete_id", "activity_id"], "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in cols})
    return out.drop(*[f"_fill_{c}" for c in cols])
