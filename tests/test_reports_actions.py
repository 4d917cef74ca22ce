"""Outages, coverage and object actions on small made-up inputs."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetops.functions.tokens import json_object
from fleetops.operators import health

PROBES = "host string, ts timestamp, status_code int, error string, interface string"


def plain_outages(checks):
    found = []
    for host in {h for h, *_ in checks}:
        moments = {}
        for h, ts, code, *_ in checks:
            if h == host:
                moments[ts] = moments.get(ts, False) or code != 200
        down = None
        for ts, failed in sorted(moments.items()):
            if failed:
                down = (down[0] if down else ts, ts, (down[2] if down else 0) + 1)
            elif down:
                found.append((host, down[0], down[1], ts, down[2], int((ts - down[0]).total_seconds())))
                down = None
        if down:
            found.append((host, down[0], down[1], None, down[2], None))
    return sorted(found, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_outages_match_a_plain_loop(spark, seed):
    """Checks from several a second to days apart, so that outages cross midnight or span whole days."""
    draw = random.Random(seed)
    checks = [(h, dt.datetime(2024, 2, 27) + dt.timedelta(seconds=draw.choice([draw.randrange(600), draw.randrange(6 * 86400)])),
               draw.choices([200, 503, None], [1, 2, seed])[0], None, None) for h in "ab" for _ in range(60)]
    checks += checks[:5]
    rows = spark.createDataFrame(checks, PROBES).repartition(3)
    got = sorted((tuple(r) for r in health.probe_outages(rows).collect()), key=str)
    assert got == plain_outages(checks)
    # What was observed is what lies between a host's first and last check.
    seen = {r.host: r.s for r in health.availability(rows).groupBy("host").agg(F.sum("observed_seconds").alias("s")).collect()}
    for host, seconds in seen.items():
        times = [ts for h, ts, *_ in checks if h == host]
        assert abs((max(times) - min(times)).total_seconds() - seconds) <= 2


# Keys that no folder can hold, and real ones whose names look like stand-ins for them.
HOSTILE = ["../b2/keep", "/b2/keep", "a//b", "x/..", "", "y" * 300]


def test_only_a_whole_json_object_is_accepted(spark):
    texts = ['{"iss":"x"}', ' {"a":[1]} ', '{"iss":"x"}]', '{"iss":"x"}] junk', '{"a":1},{"b":2}', '{"a":1} 2', "[{}]", "", "{}"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(json_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in got] == [True, True, *[False] * 6, True]
