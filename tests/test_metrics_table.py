"""The metrics table: refresh, upsert, lookups, range scans, JSON export, range requests, layers."""

import json
import os
import pathlib
import shutil

import pytest
from pyspark.sql import functions as F

from clicklens.operators import metrics_table as T
from clicklens.operators.served_series import ServedSeries

# Keys in seconds: a manual load stored some keys that way, and they must not be converted.
ROWS = [(1451793410, 0.3, 1451793400), (1451793420, 0.3, 1451793400), (1451793430, 0.4, 1451793400)]
SCHEMA = "timestamp bigint, auPRC double, classifierLastRetrained bigint"


@pytest.fixture()
def table(spark, tmp_dir):
    path = f"{tmp_dir}/metrics"
    T.replace_metrics(spark.createDataFrame(ROWS, SCHEMA), path)
    return path


def keys(df):
    return [r.timestamp for r in df.collect()]


@pytest.mark.parametrize(
    "since,until,expected",
    [
        (1451793300, 1451793399, []),
        (1451793404, 1451793422, [1451793410, 1451793420]),
        (1451793500, 1451793500, []),
        (1451793410, 1451793430, [1451793410, 1451793420]),
        (1451793420, 1451793420, []),
        (1451793430, 1451793410, []),
        ("1451793410", "1451793431", [1451793410, 1451793420, 1451793430]),
    ],
)
def test_scan(spark, table, since, until, expected):
    assert keys(T.scan_metrics(T.read_metrics(spark, table), since, until)) == expected


@pytest.mark.parametrize("since,until", [(None, None), ("foo", "bar"), (1, None), (" 1", 5), ("1.0", 5), ("99999999999999999999", 1)])
def test_scan_rejects_bad_bounds(spark, table, since, until):
    with pytest.raises(T.BadRangeError):
        T.scan_metrics(T.read_metrics(spark, table), since, until)


def test_json_documents(spark, table):
    m = T.read_metrics(spark, table)
    empty = json.loads(T.metrics_json(m, 1451793300, 1451793399).collect()[0].json)
    assert empty == {"classifierMetricsBundles": []}
    doc = json.loads(T.metrics_json(m, 1451793404, 1451793422).collect()[0].json)
    assert doc == {"classifierMetricsBundles": [{"timestamp": t, "auPRC": a, "classifierLastRetrained": c} for t, a, c in ROWS[:2]]}
    by_day = T.metrics_json_by_day(m).collect()
    assert len(by_day) == 1 and by_day[0].day == 1451793410 // 86400000


def test_upsert_replace_and_lookup(spark, table, tmp_dir):
    T.upsert_metrics(spark, spark.createDataFrame([(1451793420, 0.9, 1451793401)], SCHEMA), table, f"{tmp_dir}/stage")
    got = {r.timestamp: r.auPRC for r in T.read_metrics(spark, table).collect()}
    assert got == {1451793410: 0.3, 1451793420: 0.9, 1451793430: 0.4}
    # the same writes again change nothing
    T.upsert_metrics(spark, spark.createDataFrame([(1451793420, 0.9, 1451793401)], SCHEMA), table, f"{tmp_dir}/stage")
    assert {r.timestamp: r.auPRC for r in T.read_metrics(spark, table).collect()} == got
    lookup = T.get_metrics(T.read_metrics(spark, table), spark.createDataFrame([(1451793415,), (1451793430,)], "timestamp bigint"))
    assert keys(lookup) == [1451793430]
    T.replace_metrics(spark.createDataFrame([(1451793420, 0.5, 1)], SCHEMA), table)
    assert keys(T.read_metrics(spark, table)) == [1451793420]


def test_upsert_latest_write_wins_across_days(spark, tmp_dir):
    path = f"{tmp_dir}/m"
    day = 86400000
    T.replace_metrics(spark.createDataFrame([(day, 0.1, 1), (2 * day, 0.2, 1), (3 * day, 0.3, 1)], SCHEMA), path)
    writes = spark.createDataFrame(
        [(day, 0.5, 2, 10), (day, 0.6, 2, 20), (day, 0.6, 2, 20), (4 * day, 0.7, 2, 5)],
        SCHEMA + ", written_at bigint",
    )
    T.upsert_metrics(spark, writes, path, f"{tmp_dir}/stage", order_col="written_at")
    got = {r.timestamp: r.auPRC for r in T.read_metrics(spark, path).collect()}
    assert got == {day: 0.6, 2 * day: 0.2, 3 * day: 0.3, 4 * day: 0.7}


def test_range_requests(spark, table):
    requests = spark.createDataFrame(
        [
            (1, "1451793404", "1451793422"),
            (2, None, "5"),
            (3, "5", None),
            (4, "foo", "bar"),
            (5, "1451793430", "1451793410"),
            (6, "1.77e12", "5"),
            (7, "1", " 2"),
            (8, "-9223372036854775808", "9223372036854775807"),
            (9, "", "1"),
        ],
        "request_id bigint, since string, until string",
    )
    answers = {r.request_id: r for r in T.answer_range_requests(requests, T.read_metrics(spark, table)).collect()}
    assert answers[1].status == 200
    assert [b["timestamp"] for b in json.loads(answers[1].body)["classifierMetricsBundles"]] == [1451793410, 1451793420]
    assert {k for k, r in answers.items() if r.status == 400} == {2, 3, 4, 6, 7, 9}
    assert all(answers[k].body is None for k in (2, 3, 4, 6, 7, 9))
    assert json.loads(answers[5].body) == {"classifierMetricsBundles": []}
    assert len(json.loads(answers[8].body)["classifierMetricsBundles"]) == 3
    rejected = {r.request_id: r.reason for r in T.rejected_requests(requests).collect()}
    assert rejected == {2: "missing_since", 3: "missing_until", 4: "bad_since", 6: "bad_since", 7: "bad_until", 9: "bad_since"}


@pytest.mark.parametrize("sent_rows", [500_000, 2])
def test_answers_are_never_sent_to_every_task(spark, table, monkeypatch, sent_rows):
    monkeypatch.setattr(T, "MAX_SENT_ROWS", sent_rows)
    requests = spark.createDataFrame([(i, "0", str(2**62)) for i in range(3)] + [(3, "5", "5")], "request_id long, since string, until string")
    answers = T.answer_range_requests(requests, T.read_metrics(spark, table))
    found = {r.request_id: json.loads(r.body)[T.JSON_KEY] for r in answers.collect()}
    stored = [r.timestamp for r in T.read_metrics(spark, table).orderBy("timestamp").collect()]
    assert [[b["timestamp"] for b in found[i]] for i in range(4)] == [stored] * 3 + [[]]
    assert "BroadcastHashJoin [request_id" not in answers._jdf.queryExecution().executedPlan().toString()


def test_merge_layers(spark):
    writes = spark.createDataFrame(
        [
            (60000, 0.1, 5, "batch", 1),
            (60000, 0.2, 5, "speed", 2),
            (120000, 0.3, 6, "batch", 1),
            (120000, 0.4, 5, "speed", 9),
            (180000, 0.5, 5, "speed", 1),
            (180000, 0.6, 5, "speed", 3),
            (180000, 0.6, 5, "speed", 3),
            (240000, 0.7, 5, "batch", 1),
        ],
        SCHEMA + ", layer string, written_at bigint",
    )
    got = {r.timestamp: (r.auPRC, r.layer) for r in T.merge_layers(writes).collect()}
    assert got == {60000: (0.2, "speed"), 120000: (0.3, "batch"), 180000: (0.6, "speed"), 240000: (0.7, "batch")}


def test_series(spark, table):
    out = T.metric_series(T.read_metrics(spark, table), "auPRC", 1451793410, 1451793431).collect()
    assert [(r.timestamp, r.value) for r in out] == [(t, a) for t, a, _ in ROWS]


def test_duplicate_keys_without_order_are_rejected(spark, table, tmp_dir):
    dup = spark.createDataFrame([(1451793420, 0.9, 1), (1451793420, 0.8, 1)], SCHEMA)
    with pytest.raises(T.DuplicateKeyError):
        T.upsert_metrics(spark, dup, table, f"{tmp_dir}/stage")
    assert {r.timestamp: r.auPRC for r in T.read_metrics(spark, table).collect()}[1451793420] == 0.3


def test_unreadable_table_keeps_its_rows(spark, tmp_dir):
    from clicklens.operators import metrics_table as T

    rows = spark.createDataFrame([(60_000, 0.5, 1), (120_000, 0.6, 1)], "timestamp long, auPRC double, classifierLastRetrained long")
    path = f"{tmp_dir}/metrics"
    T.upsert_metrics(spark, rows, path, f"{tmp_dir}/stage")
    os.makedirs(f"{path}/stray=1/day=0")
    shutil.copy(next(pathlib.Path(path).glob("day=0/*.parquet")), f"{path}/stray=1/day=0/x.parquet")
    with pytest.raises(Exception):
        T.upsert_metrics(spark, rows.limit(1), path, f"{tmp_dir}/stage")
    assert spark.read.parquet(f"{path}/day=0").count() == 2


def test_untouched_days_are_never_opened(spark, tmp_dir):
    """Every file but those of one day is overwritten with bytes made up for the test that no reader accepts."""
    path, day = f"{tmp_dir}/m", T.DAY_MS
    T.replace_metrics(spark.createDataFrame([(k * day + 5, 0.1 * k, 1) for k in range(1, 6)], SCHEMA), path)
    for k in (1, 2, 4, 5):
        for file in pathlib.Path(path).glob(f"day={k}/*"):
            file.write_bytes(b"no parquet")
        for checksum in pathlib.Path(path).glob(f"day={k}/.*.crc"):
            checksum.write_bytes(b"")
    metrics = T.read_metrics(spark, path)
    with pytest.raises(Exception):
        metrics.collect()
    wanted = spark.createDataFrame([(3 * day + 5,), (3 * day + 6,)], "timestamp bigint")
    assert keys(T.get_metrics(metrics, wanted)) == [3 * day + 5]
    T.upsert_metrics(spark, spark.createDataFrame([(3 * day + 9, 0.7, 2)], SCHEMA), path, f"{tmp_dir}/stage")
    assert keys(T.scan_metrics(T.read_metrics(spark, path), 3 * day, 4 * day)) == [3 * day + 5, 3 * day + 9]


def test_readers_keep_a_whole_series_while_it_is_replaced(spark, tmp_dir):
    served = ServedSeries(spark, f"{tmp_dir}/served")
    assert served.read() is None
    series = lambda value, n: spark.createDataFrame([(k * T.DAY_MS, value, 1) for k in range(n)], SCHEMA)
    served.publish(series(0.1, 4))
    old = served.read()
    served.publish(series(0.2, 2))
    assert [r.auPRC for r in old.collect()] == [0.1] * 4 and [r.auPRC for r in served.read().collect()] == [0.2] * 2
    broken = series(0.3, 9).withColumn("auPRC", F.when(F.col("timestamp") < 5 * T.DAY_MS, 0.3).otherwise(F.raise_error(F.lit("made up")).cast("double")))
    with pytest.raises(Exception):
        served.publish(broken)
    assert [r.auPRC for r in served.read().collect()] == [0.2] * 2
    served.publish(series(0.4, 0))
    assert served.read().count() == 0 and old.count() == 4
