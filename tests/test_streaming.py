"""Queue ingest and the live layer under batching, redelivery, late data, restarts and model releases."""

import datetime as dt
import pathlib
import random

import pytest

from clicklens.operators import model as M
from clicklens.plans import archive_jobs as A
from clicklens.streaming import live as LV
from clicklens.streaming import offsets as O
from clicklens.streaming import queue as Q

BASE_MS = 1_700_000_000_000


def make_records(n, seed, first_offset=0):
    """Made-up queue records: valid lines, a few malformed ones and one invalid UTF-8 value."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        offset = first_offset + i
        ts = BASE_MS + offset * 7000 + rng.randint(0, 3000)
        broker = ts + rng.randint(1, 2000)
        fields = [str(rng.randint(0, 5)), rng.choice(["aa", "bb", "cc"]), "", f"{rng.randint(0, 9)}"]
        line = "\t".join([str(ts), str(int(rng.random() < 0.4))] + fields)
        value = line.encode()
        if offset % 17 == 5:
            value = b"\xff\xfe" + value
        elif offset % 19 == 3:
            value = b"1234"
        out.append(("ad-impressions", offset % 2, offset, None, value, dt.datetime.fromtimestamp(broker / 1000, dt.timezone.utc), 0))
    return out


def deliver(spark, folder, name, records):
    spark.createDataFrame(records, Q.QUEUE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream(spark, folder):
    return Q.read_click_stream(spark, f"{folder}/*", options={"maxFilesPerTrigger": "1"})


def expected_records(spark, records):
    decoded = Q.decode_records(spark.createDataFrame(records, Q.QUEUE_SCHEMA))
    return Q.distinct_records(decoded)


def test_archive_exactly_once(spark, tmp_dir):
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    first = make_records(40, 1)
    second = make_records(30, 2, first_offset=40)
    late = [make_records(1, 3, first_offset=5)[0]]  # a redelivery of offset 5 arrives later
    deliver(spark, src, "a", first[:20])
    deliver(spark, src, "b", first[20:] + first[:3])  # redelivered records in the next file
    Q.archive_stream(stream(spark, src), f"{work}/archive", f"{work}/quarantine", f"{work}/ckpt")
    deliver(spark, src, "c", second + late)
    Q.archive_stream(stream(spark, src), f"{work}/archive", f"{work}/quarantine", f"{work}/ckpt")
    archive = spark.read.parquet(f"{work}/archive")
    quarantine = spark.read.parquet(f"{work}/quarantine")
    expected = expected_records(spark, first + second)
    want_valid = {(r.partition, r.offset) for r in expected.where("reason is null").collect()}
    want_bad = {(r.partition, r.offset, r.reason) for r in expected.where("reason is not null").collect()}
    got_valid = [(r.partition, r.offset) for r in archive.collect()]
    assert sorted(got_valid) == sorted(want_valid) and len(got_valid) == len(set(got_valid))
    assert {(r.partition, r.offset, r.reason) for r in quarantine.collect()} == want_bad
    assert {r.reason for r in quarantine.collect()} >= {"bad_utf8", "too_few_fields"}
    assert archive.select("day").distinct().count() >= 1
    # a restart with nothing new changes nothing
    before = archive.count(), quarantine.count()
    Q.archive_stream(stream(spark, src), f"{work}/archive", f"{work}/quarantine", f"{work}/ckpt")
    assert (spark.read.parquet(f"{work}/archive").count(), spark.read.parquet(f"{work}/quarantine").count()) == before


def releases(spark, path, rels):
    M.releases_frame(spark, rels).write.mode("append").parquet(path)


def weights(k):
    return tuple(((k * j % 25) - 12) / 16 for j in range(24))


def batch_series(spark, archive_rows, release):
    obs = archive_rows.select("ts_ms", "label", "fields")
    return {r.timestamp: r.auPRC for r in A.model_series(obs, release).collect()}


def test_live_series_equals_batch_and_follows_new_models(spark, tmp_dir):
    src, work, reg = f"{tmp_dir}/src", f"{tmp_dir}/work", f"{tmp_dir}/registry"
    old = M.Release(1, BASE_MS - 10, -1.5, weights(7))
    releases(spark, reg, [old])
    handler = LV.LiveAuprc(f"{work}/a", f"{work}/q", f"{work}/state", f"{work}/live", f"{work}/stage", LV.registry_reader(reg), compact_every=2)
    recs = make_records(80, 4)
    deliver(spark, src, "a", recs[10:50])
    Q.run_to_end(stream(spark, src), handler, f"{work}/ckpt")
    deliver(spark, src, "b", recs[:10] + recs[50:])  # the first ten arrive late
    Q.run_to_end(stream(spark, src), handler, f"{work}/ckpt")
    live = {r.timestamp: (r.auPRC, r.classifierLastRetrained) for r in spark.read.parquet(f"{work}/live").collect()}
    expected = batch_series(spark, spark.read.parquet(f"{work}/a"), old)
    assert set(live) == set(expected)
    assert all(abs(live[k][0] - expected[k]) < 1e-12 and live[k][1] == old.trained_at_ms for k in expected)
    # restart with nothing new: unchanged
    Q.run_to_end(stream(spark, src), handler, f"{work}/ckpt")
    assert {r.timestamp: r.auPRC for r in spark.read.parquet(f"{work}/live").collect()} == {k: v[0] for k, v in live.items()}
    # a new release, then one more file: the whole series follows the new model
    new = M.Release(2, BASE_MS + 5, -0.5, weights(11))
    releases(spark, reg, [new])
    deliver(spark, src, "c", make_records(20, 5, first_offset=80))
    Q.run_to_end(stream(spark, src), handler, f"{work}/ckpt")
    live2 = {r.timestamp: (r.auPRC, r.classifierLastRetrained) for r in spark.read.parquet(f"{work}/live").collect()}
    expected2 = batch_series(spark, spark.read.parquet(f"{work}/a"), new)
    assert spark.read.parquet(f"{work}/state-snapshots").select("upto").distinct().count() >= 1
    assert set(live2) == set(expected2)
    assert all(abs(live2[k][0] - expected2[k]) < 1e-12 and live2[k][1] == new.trained_at_ms for k in expected2)


@pytest.mark.parametrize("recent_ms, all_counts_read", [(3_600_000, [0]), (60_000, [0, 3])])
def test_live_series_does_not_depend_on_batches(spark, tmp_dir, recent_ms, all_counts_read):
    """A late first record, exactly on a minute, arrives in the last of four batches."""
    reg = f"{tmp_dir}/registry"
    releases(spark, reg, [M.Release(1, BASE_MS - 10, -1.5, weights(7))])
    minute = BASE_MS - BASE_MS % 60_000
    arrived = dt.datetime.fromtimestamp(BASE_MS / 1000 + 600, dt.timezone.utc)
    late = ("ad-impressions", 0, 999, None, f"{minute}\t1\taa\tb".encode(), arrived, 0)
    recs = make_records(80, 8)
    tables, read = [], []

    class Watched(LV.LiveAuprc):
        def _score_all(self, spark, release, batch_id, compact=False):
            read.append(batch_id)
            return super()._score_all(spark, release, batch_id, compact)

    for parts in ([recs + [late]], [recs[:30], recs[30:50], recs[50:65], recs[65:] + [late]]):
        work = f"{tmp_dir}/work{len(parts)}"
        handler = Watched(f"{work}/a", f"{work}/q", f"{work}/state", f"{work}/live", f"{work}/stage", LV.registry_reader(reg), recent_ms=recent_ms)
        read.clear()
        for batch_id, part in enumerate(parts):
            handler(spark.createDataFrame(part, Q.QUEUE_SCHEMA), batch_id)
        tables.append({r.timestamp: r.auPRC for r in spark.read.parquet(f"{work}/live").collect()})
    assert read == all_counts_read
    assert min(tables[0]) == minute and tables[0].keys() == tables[1].keys()
    assert all(tables[1][k] == pytest.approx(v, abs=1e-12) for k, v in tables[0].items())


def test_score_with_reload_uses_release_known_at_arrival(spark, tmp_dir):
    src, work, reg = f"{tmp_dir}/src", f"{tmp_dir}/work", f"{tmp_dir}/registry"
    recs = make_records(30, 6)
    split = BASE_MS + 15 * 7000
    r1 = M.Release(1, BASE_MS + 100, -1.0, weights(3))
    r2 = M.Release(2, split, 0.5, weights(9))
    releases(spark, reg, [r1, r2])
    handler = LV.ScoreWithReload(f"{work}/a", f"{work}/q", f"{work}/scores", LV.registry_reader(reg))
    deliver(spark, src, "a", recs)
    Q.run_to_end(stream(spark, src), handler, f"{work}/ckpt")
    scores = {(r.partition, r.offset): (r.model_version, r.score) for r in spark.read.parquet(f"{work}/scores").collect()}
    archive = spark.read.parquet(f"{work}/a")
    for row in A.X.with_mask(archive).collect():
        rel = r2 if row.broker_ms >= r2.trained_at_ms else (r1 if row.broker_ms >= r1.trained_at_ms else None)
        version, score = scores[(row.partition, row.offset)]
        if rel is None:
            assert version is None and score is None
        else:
            margin = rel.intercept + sum(w for s, w in enumerate(rel.weights) if (row.mask >> s) & 1)
            assert version == rel.model_version and score == pytest.approx(1 / (1 + 2.718281828459045 ** (-margin)), rel=1e-12)


def test_late_rows(spark):
    recs = [
        ("t", 0, 0, None, b"59999\t1\ta", dt.datetime.fromtimestamp(61, dt.timezone.utc), 0),
        ("t", 0, 1, None, b"60000\t0\ta", dt.datetime.fromtimestamp(60.5, dt.timezone.utc), 0),
        ("t", 0, 2, None, b"200000\t0\ta", dt.datetime.fromtimestamp(201, dt.timezone.utc), 0),
    ]
    decoded = Q.decode_records(spark.createDataFrame(recs, Q.QUEUE_SCHEMA)).where("reason is null")
    got = [(r.cutoff, r.n_rows, r.n_late) for r in LV.late_rows_by_cutoff(decoded).orderBy("cutoff").collect()]
    assert got == [(60000, 1, 1), (120000, 1, 0), (180000, 0, 0), (240000, 1, 0)]


def test_batches_never_open_the_archive(spark, tmp_dir):
    """What earlier batches stored is overwritten with bytes made up for the test that no reader accepts."""
    ingest = Q.QueueIngest(f"{tmp_dir}/a", f"{tmp_dir}/q")
    frame = lambda records: spark.createDataFrame(records, Q.QUEUE_SCHEMA)
    records = make_records(60, 9)
    ingest(frame(records[:20] + records[30:40]), 0)
    for stored in ("a", "q"):
        for file in pathlib.Path(f"{tmp_dir}/{stored}").rglob("*.parquet"):
            file.write_bytes(b"no parquet")
            file.with_name(f".{file.name}.crc").unlink()
    valid = lambda part: {r.offset for r in Q.decode_records(frame(part)).where("reason IS NULL").collect()}
    # replays of stored records, the gap between them, and new ones; then the same batch again
    for _ in range(2):
        assert {r.offset for r in ingest.ingest(frame(records[10:50]), 1).collect()} == valid(records[20:30] + records[40:50])
    assert ingest.ingest(frame(records[:50]), 2).count() == 0
    index = ingest.index.before(spark, 3).orderBy("partition").collect()
    assert [(r.partition, r.first, r.last) for r in index if r.first == r.partition]
    assert {r.offset for r in ingest.ingest(frame(records), 7).collect()} == valid(records[50:])  # batch numbers may skip


def test_intervals(spark):
    offsets = [0, 1, 2, 5, 6, 9, O.BLOCK - 1, O.BLOCK, O.BLOCK + 1, 3 * O.BLOCK]
    records = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets if o != 5 or p], "topic string, partition int, offset bigint")
    found = {(r.partition, r.first, r.last) for r in O.intervals_of(records.union(records)).collect()}
    rest = {(9, 9), (O.BLOCK - 1, O.BLOCK + 1), (3 * O.BLOCK, 3 * O.BLOCK)}
    assert found == {(p, *i) for p in (0, 1) for i in rest | {(0, 2), (5 + (p == 0), 6)}}
    asked = spark.createDataFrame([("t", 0, o) for o in (2, 3, 5, 6, O.BLOCK, 2 * O.BLOCK, 4 * O.BLOCK)] + [("u", 0, 0)], "topic string, partition int, offset bigint")
    assert {(r.topic, r.offset) for r in O.unseen(asked, O.intervals_of(records)).collect()} == {
        ("t", 3), ("t", 5), ("t", 2 * O.BLOCK), ("t", 4 * O.BLOCK), ("u", 0)
    }
