"""Log-line parsing, quarantine reasons and time backfill."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import pytest

from clicklens.functions import lines as L
from clicklens.operators import parse as P

# Log lines made up for these tests; BAD holds deliberately malformed ones.
GOOD = [
    ("1000\t1\ta\tb", 1000, 1.0, ["a", "b"]),
    ("1001\t0\ta\t\tb", 1001, 0.0, ["a", "", "b"]),
    ("1002\t0\ta\tb\t\t", 1002, 0.0, ["a", "b"]),
    ("1003\t1", 1003, 1.0, []),
    ("-5\t 1.0 \tx\r", -5, 1.0, ["x\r"]),
    ("7\t1\t\t\t", 7, 1.0, []),
]
BAD = [
    ("x\t1\ta", "bad_timestamp"),
    ("1004\tyes\ta", "bad_label"),
    ("1005", "too_few_fields"),
    ("12.0\t1\ta", "bad_timestamp"),
    (" 12\t1\ta", "bad_timestamp"),
    ("", "empty"),
    ("\t\t", "empty"),
    ("99999999999999999999\t1\ta", "bad_timestamp"),
    ("5\t2\ta", "bad_label"),
    ("5\t-1\ta", "bad_label"),
    ("5\t?", "bad_label"),
    ("5\t\ta", "bad_label"),
]


def lines_df(spark, values):
    return spark.createDataFrame([(f"file{i % 2}", i, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string")


def test_valid_lines(spark):
    out = P.parse_timestamped(lines_df(spark, [g[0] for g in GOOD] + [b[0] for b in BAD])).orderBy("line_no").collect()
    assert [(r.ts_ms, r.label, r.fields) for r in out] == [(t, lab, f) for _, t, lab, f in GOOD]


def test_quarantine_reasons_and_completeness(spark):
    df = lines_df(spark, [g[0] for g in GOOD] + [b[0] for b in BAD])
    bad = P.quarantine_timestamped(df).orderBy("line_no").collect()
    assert [(r.value, r.reason) for r in bad] == BAD
    assert P.parse_timestamped(df).count() + len(bad) == df.count()


def test_untimed_lines(spark):
    values = ["1\ta\tb", "0\ta\t\tb\t\t", "1.0", "yes\ta", "2\ta", "-1\ta", "", " 0 \tz"]
    df = lines_df(spark, values)
    out = P.parse_labeled(df).orderBy("line_no").collect()
    assert [(r.label, r.fields) for r in out] == [(1.0, ["a", "b"]), (0.0, ["a", "", "b"]), (1.0, []), (0.0, ["z"])]
    reasons = [r.reason for r in P.quarantine_labeled(df).orderBy("line_no").collect()]
    assert reasons == ["bad_label", "bad_label", "bad_label", "empty"]


line_text = st.text(alphabet=st.sampled_from(list("0123456789-+. \tyesx\r") + ["é"]), max_size=25)


@settings(max_examples=40, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_fast_validity_equals_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    value = F.col("value")
    mism = df.where(
        (L.timestamped_line(value)["reason"].isNull() != L.is_valid_timestamped(value))
        | (L.untimed_line(value)["reason"].isNull() != L.is_valid_untimed(value))
    )
    assert mism.count() == 0


def test_seconds_to_ms_truncates():
    assert P.seconds_to_ms(10) == 10000
    assert P.seconds_to_ms(0.001) == 1
    assert P.seconds_to_ms(0.0005) == 0
    assert P.seconds_to_ms(1.001) == 1000


def test_assign_event_time(spark):
    df = lines_df(spark, ["a", "b", "c"])
    for step, expected in ((0.001, [10000, 10001, 10002]), (0.0005, [10000, 10000, 10000]), (1.001, [10000, 11000, 12000])):
        got = P.assign_event_time(df, 10, step, order_by=("line_no",)).orderBy("line_no").select("ts_ms").collect()
        assert [r.ts_ms for r in got] == expected


def test_assign_event_time_over_many_partitions(spark):
    rows = [(f"f{i % 7}", i // 7, str(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(13)
    got = P.assign_event_time(df, 1.0, 0.002).select("file_name", "line_no", "ts_ms").collect()
    order = sorted((f, n) for f, n, _ in rows)
    expected = {k: 1000 + 2 * i for i, k in enumerate(order)}
    assert {(r.file_name, r.line_no): r.ts_ms for r in got} == expected


def test_backfill_lines_keeps_every_line(spark):
    df = lines_df(spark, ["1\ta", "", "junk"])
    out = P.backfill_lines(df, 5, 0.001).orderBy("file_name", "line_no").collect()
    assert [r.value for r in out] == ["5000\t1\ta", "5001\tjunk", "5002\t"]


def test_every_line_gets_its_own_time(spark, data_dir):
    """Enough rows for range boundaries to be sampled, with the text kept beside them."""
    from clicklens.operators import parse as P

    raw = spark.read.parquet(f"{data_dir}/sf0.1/raw_ad_lines.parquet")
    timed = P.assign_event_time(raw.repartition(7), 10.0, 0.002).select("file_name", "line_no", "ts_ms").collect()
    ordered = [r.ts_ms for r in sorted(timed)]
    assert ordered == [10_000 + 2 * n for n in range(raw.count())]


def test_invalid_lines_end_the_query_when_asked(spark):
    good = spark.createDataFrame([("5\t1\ta",)], "value string")
    assert P.parse_timestamped(good, on_error="fail").count() == 1
    for parse in (P.parse_timestamped, P.parse_labeled):
        with pytest.raises(Exception, match="not a valid observation: x"):
            parse(spark.createDataFrame([("x",)], "value string"), on_error="fail").count()


def test_every_line_is_either_parsed_or_quarantined(spark):
    """Labels made up for the test: some equal to 0 or 1, some only nearly so, some no numbers."""
    labels = ["1", "0", "+1", "-1", "-0", "01.", ".0", "1.000", "1.00000000000000000001", "0.99999999999999999999", "1e0", "0x1",
              "1e-400", "0." + "0" * 400 + "1", "NaN", "1d", "1f", "true", "\u0661", " 1 ", "\u00a01", "1\r", "1\n", "", " ", "+", ".", "-.0", "--1", "1.0.0"]
    values = [f"{ts}\t{label}{end}" for label in labels for ts in ("5", "-7") for end in ("", "\t", "\ta\t\tb", "\t \t")]
    lines = lines_df(spark, values)
    for parse, quarantine, rows in (
        (P.parse_timestamped, P.quarantine_timestamped, lines),
        (P.parse_labeled, P.quarantine_labeled, lines.withColumn("value", F.substring_index("value", "\t", -1)).unionByName(lines.withColumn("value", F.expr("substring(value, instr(value, '\\t') + 1)")))),
    ):
        good, bad = parse(rows), quarantine(rows)
        assert sorted(r.line_no for r in good.collect() + bad.collect()) == sorted(r.line_no for r in rows.collect())
        assert good.where("label IS NULL OR label NOT IN (0.0, 1.0)").count() == 0
