"""Tables that are kept up to date by merging what arrived, stopped and run again."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tripflow.plans import feed
from tripflow.sinks import keyed, published
from tripflow.streaming import jobs

FEED = "station_id long, observed_at timestamp, name string, latitude double, longitude double"


def history_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_merged_in_parts_equals_one_run(spark, tmp_path, monkeypatch):
    """Made-up polls of docks that are renamed, moved and moved back; some arrive late, twice, or without a point."""
    rng = random.Random(2)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for dock in range(12):
        name, lat = f"dock {dock}", 51.5
        for k in range(60):
            if rng.random() < 0.1:
                name = rng.choice([f"dock {dock}", f"Dock {dock}"])
            if rng.random() < 0.05:
                lat = rng.choice([51.5, 51.6])
            rows.append((dock, start + timedelta(hours=5 * k), name, lat if rng.random() > 0.05 else None, -0.1))
    late = [r for r in rows if r[0] < 4 and rng.random() < 0.2]
    timely = [r for r in rows if r not in late]
    parts = [[r for r in timely if r[1] < start + timedelta(days=6) and r[0] != 11], [r for r in timely if r[1] >= start + timedelta(days=6) or r[0] == 11], late, late[:5] + timely[-3:]]
    root, so_far = str(tmp_path), []
    assert feed.stored_history(spark, root) is None
    for part in parts:
        so_far += part
        arrived, everything = (spark.createDataFrame(x, FEED).repartition(3) for x in (part, so_far))
        before = feed.stored_history(spark, root)
        with monkeypatch.context() as stopped:  # between writing the table and publishing it
            stopped.setattr(published, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                feed.merge_into_history(arrived, everything, root)
        after = feed.stored_history(spark, root)
        assert (before is None and after is None) or history_rows(before) == history_rows(after)
        feed.merge_into_history(arrived, everything, root)
        assert history_rows(feed.stored_history(spark, root)) == history_rows(feed.history_of(everything))


def test_a_keyed_table_has_one_row_for_each_key_after_every_batch(spark, tmp_path):
    rng = random.Random(9)
    start, latest = datetime(2024, 1, 1, tzinfo=timezone.utc), {}
    assert keyed.keyed_table(spark, str(tmp_path)) is None
    for batch_id in range(4):
        rows = [(rng.randrange(30) if batch_id < 3 else 7, start + timedelta(minutes=rng.randrange(10**6)), rng.randrange(99)) for _ in range(15)]
        batch = spark.createDataFrame(rows, "id long, time timestamp, value int")
        before = published.published(spark, str(tmp_path))
        keyed.upsert(batch, batch_id, str(tmp_path), "id", "time", buckets=8)
        for key, time, value in rows:
            latest[key] = max(latest.get(key, (time, value)), (time, value))
        keyed.upsert(batch.limit(0), batch_id, str(tmp_path), "id", "time", buckets=8)  # comes again
        found = keyed.keyed_table(spark, str(tmp_path)).collect()
        assert {r.id: r.value for r in found} == {k: v for k, (_, v) in latest.items()} and len(found) == len(latest)
    changed = published.published(spark, str(tmp_path))["buckets"].items() - before["buckets"].items()
    assert len(changed) == 1  # the last batch had a single key


def test_streams_go_on_after_a_restart(spark, tmp_path, monkeypatch):
    """Made-up rides and polls that arrive in three files, read one by one, with a stop in the second."""
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rides = [(k, k % 5, start + timedelta(hours=k), start + timedelta(hours=k + 1)) for k in range(300)]
    rides += [(900, 1, start, start + timedelta(hours=90)), (5, 0, start + timedelta(hours=5), start + timedelta(hours=6))]
    out, state = f"{tmp_path}/out", f"{tmp_path}/state"

    def run():
        stream = jobs._stream(spark, str(tmp_path), "hires", ["rental_id", "start_station_id", "start_date", "loaded_at"], files_per_batch=1)
        jobs.run_hourly_departures(stream, out, state)

    parts = [rides[:100] + rides[300:], rides[100:200], rides[200:300]]
    for k, part in enumerate(parts):
        table = spark.createDataFrame(part, "rental_id long, start_station_id long, start_date timestamp, loaded_at timestamp")
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/hires.parquet")
        if k == 1:
            with monkeypatch.context() as stopped:
                stopped.setattr(jobs, "publish", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division"):
                    run()
        run()
        finished, waiting = (f(spark, out).collect() for f in (jobs.finished_windows, jobs.open_windows))
        counted = {(r.station_id, r.window_start): r.departures for r in finished + waiting}
        assert len(counted) == len(finished) + len(waiting) == 100 * (k + 1) and set(counted.values()) == {1}
        assert len(waiting) < 60
