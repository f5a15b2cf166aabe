"""Landing-line parsing and topic reports, against made-up lines and the SQL beside them."""

import datetime as dt
import math

import duckdb
import pytest

from decanter.plans import landing as landing_jobs
from decanter.plans import reports
from decanter.sources import landing


def test_csv_line_cases(spark):
    # made-up landing lines covering padding, extra fields, short lines, headers and bad numbers
    lines = [
        (1, " 7.4 ;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"),
        (2, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5;LOT-1;"),
        (3, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56"),
        (4, '"fixed acidity";"volatile acidity";"c";"d";"e";"f";"g";"h";"i";"j";"k";"quality"'),
        (5, "7,4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"),
        (6, "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4\r"),
        (7, ""),
        (8, "7.4;−0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"),
        (9, "7.4;0.7;0;1.9;0.076; 11;34;0.9978;3.51;0.56;9.4;5"),
        (10, "7.40;.5;1e1;1.;0.076;11;34;0.9978;3.51;0.56;9.4;n/a"),
    ]
    df = spark.createDataFrame([("f", n, l) for n, l in lines], "path string, line_no long, line string")
    ok = {r["line_no"]: r for r in landing.read_records_csv(df).collect()}
    assert sorted(ok) == [1, 2, 6, 10]
    assert ok[1]["fixed_acidity"] == 7.4 and ok[1]["quality"] == 5.0
    assert ok[6]["alcohol"] == 9.4 and ok[6]["quality"] is None
    assert ok[10]["volatile_acidity"] == 0.5 and ok[10]["citric_acid"] == 10.0 and ok[10]["quality"] is None
    rej = {r["line_no"]: (r["reason"], r["field"]) for r in landing.csv_rejects(df).collect()}
    assert rej == {3: ("too_few_fields", None), 4: ("bad_number", 1), 5: ("bad_number", 1),
                   7: ("too_few_fields", None), 8: ("bad_number", 2), 9: ("bad_number", 6)}


def test_model_drop_listing(spark):
    files = spark.createDataFrame([
        ("file:/drop/d1/a.pmml", b"x"), ("file:/drop/d1/b.pb", b""), ("file:/drop/d1/c.PMML", b"x"),
        ("file:/drop/d1/d.pmml.bak", b"x"), ("file:/drop/d1/archive/e.pmml", b"x"),
        ("file:/drop/d1/modèle f.pmml", b"x"), ("file:/drop/d1/README", b"x")],
        "path string, content binary")
    got = {r["name"]: r["model_type"] for r in landing.model_files_updates(files, "file:/drop").collect()}
    assert got == {"a": 1, "b": 0, "modèle f": 1}


def _duck(sf, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["record_messages", "model_messages", "record_lines", "model_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("job, sql", [
    (reports.partition_offsets, reports.PARTITION_OFFSETS_SQL),
    (reports.duplicate_messages, reports.DUPLICATE_MESSAGES_SQL),
    (reports.late_records, reports.LATE_RECORDS_SQL),
    (landing_jobs.read_records_csv, landing_jobs.READ_RECORDS_CSV_SQL),
    (landing_jobs.csv_rejects, landing_jobs.CSV_REJECTS_SQL),
    (landing_jobs.read_model_files, landing_jobs.READ_MODEL_FILES_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_their_sql(spark, request, which, job, sql):
    sf = request.getfixturevalue(which)
    cols, rows = _duck(sf, sql)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in job(spark, sf).select(*cols).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
    assert got == want


def test_lateness_chunks_agree_with_one_chunk(spark, small):
    raw = spark.read.parquet(f"{small}/record_messages.parquet")
    a = {tuple(r) for r in reports.late_messages(raw, chunk=97).collect()}
    b = {tuple(r) for r in reports.late_messages(raw, chunk=1 << 40).collect()}
    assert a == b and len(a) > 0


def test_hot_keys_and_profile(spark, small):
    hot = hot = reports.hot_data_types(spark, small).collect()
    assert [r["rank"] for r in hot] == list(range(1, 11))
    assert all(hot[i]["records"] >= hot[i + 1]["records"] for i in range(9))
    prof = reports.feature_profile(spark, small)
    assert prof.select("feature").distinct().count() == 11


def test_rank_keys_breaks_ties_by_utf8_bytes(spark):
    import unicodedata
    nfc = unicodedata.normalize("NFC", "rosé")
    nfd = unicodedata.normalize("NFD", "rosé")
    keys = ["wine", "Wine", "wine ", nfc, nfd, "", "b"] * 2 + ["b"]
    recs = spark.createDataFrame([(k,) for k in keys], "data_type string")
    got = [(r["rank"], r["data_type"], r["records"]) for r in reports.rank_keys(recs, top=4).collect()]
    tied = sorted({k for k in keys if k != "b"}, key=lambda k: k.encode("utf-8"))
    assert got == [(1, "b", 3)] + [(i + 2, k, 2) for i, k in enumerate(tied[:3])]


def test_publishing_twice_keeps_both(spark, tmp_path):
    from decanter.sources.topics import write_messages

    messages = spark.createDataFrame([(b"k", b"1"), (None, b"")], "key binary, value binary")
    for _ in range(2):
        write_messages(messages, "topic", path=str(tmp_path / "topic"))
    rows = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert len(rows) == 4 and len({r["offset"] for r in rows}) == 4
