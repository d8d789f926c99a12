"""Upload decoding against Python's csv module on made-up files with odd rows."""

from __future__ import annotations

import base64
import csv
import datetime as dt
import io
import re

from stridelake.sources.csv_uploads import CSV_COLUMNS, ingest_activities_csv

HEADER = ",".join(CSV_COLUMNS)


def _upload(uid, name, text, when, bom=False):
    raw = ("﻿" if bom else "") + text
    return (uid, name, when, base64.b64encode(raw.encode("utf-8")).decode("ascii"))


def _expected(uploads):
    """Brute force: parse each upload with the csv module and keep the latest upload per key."""
    best = {}
    for uid, name, when, data in uploads:
        n = (name or "").strip().lower()
        if not re.fullmatch(r"[a-z]+", n):
            continue
        text = base64.b64decode(data).decode("utf-8").lstrip("﻿")
        recs = [r for r in csv.reader(io.StringIO(text, newline=""))
                if r and not (len(r) == 1 and r[0].strip() == "")]
        for line, r in enumerate(recs[1:], start=1):
            if len(r) != 14 or not re.fullmatch(r"\s*-?\d+\s*", r[0]):
                continue
            key = ("csv_" + n, int(r[0]))
            rank = (when, uid, -line)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_decoding_matches_csv_module(spark):
    # Made-up activity files for the test, with the oddities real exports show.
    body1 = (HEADER + "\r\n"
             "1,\"Hill repeats, hard\",Run,2024-05-01 07:00:00,10000.5,3000,3100,50,3.3,4.0,150,160,80,30\r\n"
             "\r\n"
             "2,\"She said \"\"go\"\"\",Run,2024-05-02 07:00:00,n/a,2900,2950,,3.4,,,,,30\r\n"
             "3,\"two\nlines\",Ride,2024/05/03 07:00,5000,abc,1200,10,5,6,120,130,85,\r\n"
             "4,short,row\r\n"
             "x5,bad id,Run,2024-05-04 07:00:00,1,1,1,1,1,1,1,1,1,1\r\n")
    body2 = (HEADER + "\n"
             "1,Edited name,Run,2024-05-01 07:00:00,10000.5,3000,3100,50,3.3,4.0,150,160,80,31\n"
             "6,  padded  ,Walk,2024-05-06 07:00:00,3000,1500,1600,5,2,3,100,110,,31\n")
    uploads = [
        _upload(1, "  Tester ", body1, dt.datetime(2024, 5, 10), bom=True),
        _upload(2, "tester", body2, dt.datetime(2024, 6, 10)),
        _upload(3, "bad name 2", body2, dt.datetime(2024, 7, 10)),
        _upload(4, None, body2, dt.datetime(2024, 7, 11)),
    ]
    df = spark.createDataFrame(uploads, "upload_id long, athlete_name string, uploaded_at timestamp_ntz, csv_data string")
    rows, quarantine = ingest_activities_csv(df)
    got = {(r.athlete_id, r.activity_id): r for r in rows.collect()}
    want = _expected(uploads)
    assert set(got) == set(want)
    for key, fields in want.items():
        r = got[key]
        assert r.activity_name == fields[1]
        assert r.activity_type == fields[2]
    assert got[("csv_tester", 1)].activity_name == "Edited name"
    assert got[("csv_tester", 1)].age == 31.0
    assert got[("csv_tester", 2)].activity_name == 'She said "go"'
    assert got[("csv_tester", 2)].distance is None
    assert got[("csv_tester", 3)].activity_name == "two\nlines"
    assert got[("csv_tester", 3)].start_date_local is None and got[("csv_tester", 3)].moving_time is None
    assert got[("csv_tester", 6)].activity_name == "  padded  "
    assert {r.source for r in got.values()} == {"csv"}
    reasons = sorted((r.record_id, r.reason) for r in quarantine.collect())
    assert (3, "invalid athlete name") in reasons and (4, "invalid athlete name") in reasons
    assert sum(1 for _, why in reasons if why == "wrong field count") == 1
    assert sum(1 for _, why in reasons if why == "activity_id is not a whole number") == 1


def test_real_uploads_match_csv_module(spark, data_root):
    import duckdb
    path = f"{data_root}/sf0.01/csv_uploads.parquet"
    uploads = duckdb.sql(f"select upload_id, athlete_name, uploaded_at, csv_data from '{path}'").fetchall()
    rows, _ = ingest_activities_csv(spark.read.parquet(path))
    got = {(r.athlete_id, r.activity_id): r.activity_name for r in rows.collect()}
    want = _expected(uploads)
    assert got == {k: v[1] for k, v in want.items()}


def test_quotes_inside_a_field_and_lone_carriage_returns_are_text(spark):
    # Made-up runs: a quote opens a quoted field only at the start of the field, and only LF or CRLF end a line.
    run = lambda i, name: f"{i},{name},Run,2024-05-0{i} 07:00:00,5000,1500,1600,5,3,4,150,160,80,30"
    names = ['6" tape', '7" tape', '"a ""b"", c\r\nd"', "one\rtwo", '"ends here"', 'x"y,z"'[:3]]
    text = HEADER + "\n" + "".join(run(i, n) + ("\r\n" if i % 2 else "\n") for i, n in enumerate(names, 1))
    df = spark.createDataFrame([_upload(1, "tester", text, dt.datetime(2024, 6, 1))], "upload_id long, athlete_name string, uploaded_at timestamp_ntz, csv_data string")
    rows, quarantine = ingest_activities_csv(df)
    found = {r.activity_id: r.activity_name for r in rows.collect()}
    assert found == {1: '6" tape', 2: '7" tape', 3: 'a "b", c\r\nd', 4: "one\rtwo", 5: "ends here", 6: 'x"y'}
    assert quarantine.count() == 0
