"""Histories and audits: event versions, backup gaps, republished charts, idle rules, key rotation, rollouts."""

import base64
import datetime as dt
import json
import random

from fleetops.functions.signatures import rs256_valid
from fleetops.operators import access as A
from fleetops.operators import changes as C
from fleetops.operators import events as E
from fleetops.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 1, 1)
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def watch(spark, arrivals):
    """Made-up watch records from (seq, id, message)."""
    rows = [(seq, "MODIFIED", json.dumps({"kind": "Event", "metadata": {"uid": uid}, "message": message}), T0 + dt.timedelta(seconds=seq))
            for seq, uid, message in arrivals]
    return spark.createDataFrame(rows, SCHEMAS["watch_events"])


def versions(arrivals):
    found = {}
    for seq, uid, message in sorted(set(arrivals)):
        past = found.setdefault(uid, [])
        if past and past[-1][0] == message:
            past[-1][2] += 1
        else:
            if past:
                past[-1][4] = T0 + dt.timedelta(seconds=seq)
            past.append([message, seq, 1, T0 + dt.timedelta(seconds=seq), None])
    return sorted((uid, i, *v) for uid, past in found.items() for i, v in enumerate(past, 1))


def test_event_versions_equal_a_plain_loop_at_any_block_size(spark):
    rng = random.Random(3)
    arrivals = [(seq, "hot" if rng.random() < 0.5 else rng.choice("abc"), rng.choice("xxxxy")) for seq in range(150)]
    arrivals += arrivals[:20]
    for block_size in (4, 1000):
        got = E.event_history(watch(spark, arrivals), block_size).select(
            "id", "version", "message", "first_seq", "arrivals", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, got)) == versions(arrivals)


def test_current_versions_are_the_event_store(spark, odd_tables):
    table = read_table(spark, odd_tables, "watch_events")
    now = E.event_history(table, 7).where("valid_to is null").select(*E.FLAT_FIELDS)
    assert sorted(now.collect(), key=repr) == sorted(E.store_rows(table).select(*E.FLAT_FIELDS).collect(), key=repr)


def _json_part(part):
    return json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))


def test_key_retirement_equals_a_plain_loop(spark, small_tables):
    tokens = read_table(spark, small_tables, "signed_tokens").unionByName(read_table(spark, small_tables, "auth_tokens"))
    keys = read_table(spark, small_tables, "issuer_keys")
    seen = {(k.issuer, k.kid): [] for k in keys.collect()}
    parsed = {r.token_id: r for r in A.token_claims(read_table(spark, small_tables, "signed_tokens")).where("error is null").collect()}
    for row in read_table(spark, small_tables, "signed_tokens").where("token is not null").collect():
        if row.token_id not in parsed:
            continue
        head = _json_part(row.token.split(".")[0])
        for k in keys.where("alg = 'RS256'").collect() if head.get("alg") == "RS256" else []:
            fits = k.issuer == row.expected_issuer and head.get("kid") in (None, k.kid)
            if fits and rs256_valid(row.token.rpartition(".")[0], row.token.rpartition(".")[2], k.n, k.e):
                seen[k.issuer, k.kid].append((row.token, row.seen_at, parsed[row.token_id].exp))
    expected = []
    for key, rows in seen.items():
        live = {(t, exp) for t, _, exp in rows if exp is None or exp > AS_OF.timestamp()}
        ends = [exp for _, exp in live]
        expected.append((*key, len(rows), len({t for t, _, _ in rows}), max((s for _, s, _ in rows), default=None), len(live),
                         max(ends) if ends and None not in ends else None))
    assert any(r[2] for r in expected)
    assert sorted(map(tuple, A.key_retirement(tokens, keys, AS_OF).collect()), key=repr) == sorted(expected, key=repr)


def test_template_rollout(spark):
    def entry(root, parts, content, is_dir=False):
        return (root, parts, is_dir, 0, T0, content)

    rows = [entry("a", "ci/x", b"1"), entry("a", "ci/y", b"2"), entry("a", "ci/z", b""), entry("a", "ci/null", None), entry("a", "cix", b"3"),
            entry("b", "ci/x", b"1"), entry("b", "ci/y", b"9"), entry("b", "ci/z", None, True), entry("b", "ci/own", b"4"),
            entry("c", "ci", None, True), entry("d", "ci/x", b"1"), entry("d", "ci/y", b"2"), entry("d", "ci/z", b"")]
    entries = spark.createDataFrame(rows, SCHEMAS["path_entries"])
    report = C.template_rollout(entries, "a", ["ci"], "Update")
    assert sorted(map(tuple, report.collect())) == [("b", "Update", ["ci/y"], ["ci/z"], 1), ("c", None, [], ["ci/x", "ci/y", "ci/z"], 0),
                                                    ("d", None, [], [], 3)]
    actions = C.rollout_actions(report, C.shared_files(entries, "a", ["ci"])).collect()
    assert [(r.repository, r.path, bytes(r.content)) for r in actions] == [("b", "ci/y", b"2")]
    assert C.template_rollout(entries, "a", ["none"], "Update", "Title").where("size(missing) + unchanged > 0 or title is not null").count() == 0
