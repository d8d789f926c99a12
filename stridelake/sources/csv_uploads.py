"""Decoding of uploaded activity files (base64 CSV) into activity rows of CSV athletes.

All work stays in Spark built-ins: the payload is decoded per upload, split into
records by a regular expression that respects quoted fields (commas, doubled
quotes and line breaks inside quotes), and each record into fields the same
way. Uploads are spread over tasks; nothing is gathered on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.constants import ACTIVITY_COLUMNS
from stridelake.functions import finite

# Header of an exported activity file, in file order.
CSV_COLUMNS = ["activity_id", "activity_name", "activity_type", "start_date_local", "distance",
               "moving_time", "elapsed_time", "total_elevation_gain", "average_speed",
               "max_speed", "average_heartrate", "max_heartrate", "average_cadence", "age"]
CSV_INTEGER_COLUMNS = ["moving_time", "elapsed_time"]
CSV_DOUBLE_COLUMNS = ["distance", "total_elevation_gain", "average_speed", "max_speed",
                      "average_heartrate", "max_heartrate", "average_cadence", "age"]
CSV_TEXT_COLUMNS = ["activity_name", "activity_type"]

_QUOTED = r'"(?:[^"]++|"")*+"'
# A record: fields up to a line end (LF or CRLF). A quote opens a quoted field only at the field's start.
_FIELD = r'(?:' + _QUOTED + r'(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = r'(' + _FIELD + r'(?:,' + _FIELD + r')*+)(?:\r?\n|\z)'
# A field, matched after a leading comma that is prepended to the record.
FIELD_PATTERN = r',(' + _QUOTED + r'(?=,|\z)|[^,]*+)'
NAME_PATTERN = r"^[a-z]+$"
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _unquote(f):
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: athlete id, decoded text (byte-order mark dropped) and a rejection reason."""
    # Decoding is the expensive step and payloads differ in size, so uploads are dealt out first.
    parts = int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uploads = uploads.repartition(parts, "upload_id")
    name = F.lower(F.trim(F.col("athlete_name")))
    raw = F.try_to_binary(F.col("csv_data"), F.lit("base64"))
    text = F.regexp_replace(F.expr("try_validate_utf8(cast(_raw as string))"), "^\ufeff", "")
    out = uploads.select("upload_id", "uploaded_at", "athlete_name",
                         F.concat(F.lit("csv_"), name).alias("athlete_id"),
                         name.alias("_name"), raw.alias("_raw"))
    out = out.withColumn("text", text)
    reason = (F.when(F.col("_name").isNull() | ~F.col("_name").rlike(NAME_PATTERN), F.lit("invalid athlete name"))
              .when(F.col("_raw").isNull(), F.lit("payload is not base64"))
              .when(F.col("text").isNull(), F.lit("payload is not UTF-8")))
    return out.withColumn("reason", reason).drop("_name", "_raw")


def upload_lines(decoded: DataFrame) -> DataFrame:
    """Body records of accepted uploads as field arrays, with the upload's header fields.

    Blank records are skipped; the first remaining record is the header and
    ``line`` numbers the body records from 1. Everything happens within the
    upload's row, so there is no shuffle.
    """
    ok = decoded.filter(F.col("reason").isNull())
    records = F.filter(F.regexp_extract_all("text", F.lit(RECORD_PATTERN), F.lit(1)),
                       lambda r: F.trim(r) != "")
    split = lambda r: F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_PATTERN), F.lit(1)), _unquote)
    per_upload = ok.select("upload_id", "uploaded_at", "athlete_id", records.alias("records"))
    per_upload = per_upload.select(
        "upload_id", "uploaded_at", "athlete_id",
        F.transform(split(F.element_at("records", 1)), lambda h: F.trim(h)).alias("header"),
        F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("body"))
    lines = per_upload.select("upload_id", "uploaded_at", "athlete_id", "header",
                              F.posexplode("body").alias("line", "record"))
    return lines.select("upload_id", "uploaded_at", "athlete_id", "header",
                        (F.col("line") + 1).alias("line"), "record",
                        split(F.col("record")).alias("fields"))


def ingest_activities_csv(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(activities, quarantine) for CSV athletes.

    A bad name rejects the whole upload; a line with other than 14 fields or a
    non-integer activity id is rejected alone. Numbers that are empty or do not
    parse become null; one row per (athlete, activity) from the latest upload.
    """
    decoded = decode_uploads(uploads)
    bad_uploads = decoded.filter(F.col("reason").isNotNull()).select(
        F.lit("csv_uploads").alias("table"), F.col("athlete_name").alias("athlete_id"),
        F.col("upload_id").alias("record_id"), F.lit(None).cast("int").alias("line"),
        "reason")
    body = upload_lines(decoded)

    def field(name):
        idx = F.array_position("header", F.lit(name))
        return F.when(idx > 0, F.element_at("fields", idx.cast("int")))

    body = body.withColumn("_id", F.trim(field("activity_id")).try_cast("bigint"))
    reason = (F.when(F.size("fields") != len(CSV_COLUMNS), F.lit("wrong field count"))
              .when(F.col("_id").isNull(), F.lit("activity_id is not a whole number")))
    body = body.withColumn("reason", reason)
    bad_lines = body.filter(F.col("reason").isNotNull()).select(
        F.lit("csv_uploads").alias("table"), "athlete_id", F.col("upload_id").alias("record_id"),
        F.col("line").cast("int").alias("line"), "reason")
    good = body.filter(F.col("reason").isNull())

    cols = {c: F.lit(None) for c in ACTIVITY_COLUMNS}
    cols["athlete_id"] = F.col("athlete_id")
    cols["activity_id"] = F.col("_id")
    for c in CSV_TEXT_COLUMNS:
        cols[c] = field(c)
    local = field("start_date_local")
    cols["start_date_local"] = F.when(local.rlike(LOCAL_TIME_PATTERN),
                                      local.try_cast("timestamp_ntz"))
    for c in CSV_INTEGER_COLUMNS:
        cols[c] = F.trim(field(c)).try_cast("bigint")
    for c in CSV_DOUBLE_COLUMNS:
        cols[c] = finite(F.trim(field(c)).try_cast("double"))
    cols["source"] = F.lit("csv")
    types = {"athlete_id": "string", "activity_id": "bigint", "activity_name": "string",
             "activity_type": "string", "sport_type": "string", "start_date": "timestamp_ntz",
             "start_date_local": "timestamp_ntz", "timezone": "string", "distance": "double",
             "moving_time": "bigint", "elapsed_time": "bigint", "total_elevation_gain": "double",
             "average_speed": "double", "max_speed": "double", "average_heartrate": "double",
             "max_heartrate": "double", "elev_high": "double", "elev_low": "double",
             "start_latlng": "array<double>", "end_latlng": "array<double>",
             "achievement_count": "bigint", "kudos_count": "bigint", "suffer_score": "double",
             "average_cadence": "double", "average_watts": "double",
             "weighted_average_watts": "double", "kilojoules": "double", "device_watts": "boolean",
             "has_heartrate": "boolean", "max_watts": "double", "device_name": "string",
             "workout_type": "bigint", "source": "string", "age": "double"}
    typed = good.select(*[cols[c].cast(types[c]).alias(c) for c in ACTIVITY_COLUMNS],
                        "uploaded_at", "upload_id", F.col("line").alias("_line"))
    payload = [c for c in ACTIVITY_COLUMNS if c not in ("athlete_id", "activity_id")]
    latest = typed.groupBy("athlete_id", "activity_id").agg(
        F.max_by(F.struct(*payload),
                 F.struct("uploaded_at", "upload_id", -F.col("_line"))).alias("_row"))
    activities = latest.select(*[F.col(c) if c in ("athlete_id", "activity_id") else
                                 F.col(f"_row.{c}").alias(c) for c in ACTIVITY_COLUMNS])
    return activities, bad_uploads.unionByName(bad_lines)
