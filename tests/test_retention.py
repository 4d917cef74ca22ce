"""Retention: stamp parsing, boundaries, tiers and the keep/delete plan."""

import datetime as dt
from hypothesis import strategies as st

from fleetops.functions.times import month_start_before, week_start_before

UTC = dt.timezone.utc
SCHEMA = "bucket string, key string, size bigint, last_modified timestamp"


def objects(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_boundaries():
    assert week_start_before(dt.date(2024, 10, 31)) == dt.datetime(2024, 10, 21, tzinfo=UTC)
    assert month_start_before(dt.date(2024, 10, 31)) == dt.datetime(2024, 9, 1, tzinfo=UTC)
    # 31 March: one calendar month back is February; overflow rolls into March.
    assert month_start_before(dt.date(2024, 3, 31)) == dt.datetime(2024, 2, 1, tzinfo=UTC)
    assert month_start_before(dt.date(2024, 3, 31), "overflow") == \
        dt.datetime(2024, 3, 1, tzinfo=UTC)
    assert month_start_before(dt.date(2024, 1, 15)) == dt.datetime(2023, 12, 1, tzinfo=UTC)


def model_plan(keys, as_of):
    """Sequential model of the policy: sort newest first, keep the first per period."""
    w = week_start_before(as_of).replace(tzinfo=None)
    m = month_start_before(as_of).replace(tzinfo=None)
    parsed = []
    for k in set(keys):
        try:
            parsed.append((dt.datetime.strptime(k[2:], "%Y-%m-%d_%H-%M-%S"), k))
        except ValueError:
            pass
    parsed.sort(key=lambda p: (-p[0].timestamp(), p[1]))
    seen, out = set(), {}
    for ts, k in parsed:
        if ts >= w:
            out[k] = "KEEP"
            continue
        period = ("d", ts.date()) if ts >= m else ("m", ts.year, ts.month)
        out[k] = "DELETE" if period in seen else "KEEP"
        seen.add(period)
    return out


stamps = st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2025, 2, 1))
