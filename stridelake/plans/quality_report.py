"""What ingest rejected: counts per landed table and reason.

Rejected activity records (any non-finite number), rejected uploads (bad
athlete name or payload) and rejected CSV lines (field count, activity id)
are the quarantine of the ingest jobs; this report summarises them so a data
team can see after each load what was kept out and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quarantine_report(*quarantines: DataFrame) -> DataFrame:
    """Per (table, reason): rejected rows, distinct athletes and the smallest record id."""
    cols = ["table", "athlete_id", "record_id", "reason"]
    rows = quarantines[0].select(*cols)
    for q in quarantines[1:]:
        rows = rows.unionByName(q.select(*cols))
    return rows.groupBy("table", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("athlete_id").alias("athletes"),
        F.min("record_id").alias("first_record_id"))
