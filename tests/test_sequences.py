"""Day-bucketed sequence operators against a plain in-memory computation."""

import datetime
import random

from pyspark.sql import functions as F

from tripflow.functions.time import utc_date
from tripflow.operators.sequences import fill_forward, previous_row


def _rows(n=400, keys=5, seed=3):
    rng = random.Random(seed)
    t0 = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)
    out = []
    for i in range(n):
        # Times spread over a few days, so sequences cross day boundaries; some values null.
        t = t0 + datetime.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        out.append((rng.randrange(keys), t, i, rng.choice([None, 1, 2, 3])))
    return out


def test_previous_row_and_fill_forward(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, t timestamp, id int, v int")
    p = previous_row(df, ["k"], ["t", "id"], ["v", "id"], utc_date("t"))
    f = fill_forward(df, ["k"], ["t", "id"], F.col("v"), utc_date("t"), "ff")
    got_prev = {r.id: (r._has_prev, r.prev_id, r.prev_v) for r in p.collect()}
    got_ff = {r.id: r.ff for r in f.collect()}
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    for k, seq in by_key.items():
        seq.sort()
        last = None
        for j, (t, i, v) in enumerate(seq):
            if j == 0:
                assert got_prev[i] == (False, None, None)
            else:
                assert got_prev[i] == (True, seq[j - 1][1], seq[j - 1][2])
            if v is not None:
                last = v
            assert got_ff[i] == last
