"""Subnet hosts against a brute-force listing, and file-change expansion and comparison."""

import base64
import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetops.operators import changes as C
from fleetops.operators import network as N

SUBNETS = ["10.0.0.7/30", "10.0.1.0/24", "10.0.0.9/31", "10.0.0.9/32", "192.168.4.4/22",
           "::1/64", "10.0.0.0/33", "1.2.3/24", "300.1.1.1/8"]
SEEN = ["10.0.0.5", "10.0.0.4", "10.0.0.6", "10.0.0.7", "10.0.1.1", "10.0.1.255", "10.0.0.9",
        "192.168.5.200", "192.168.7.255", "bad", None, "10.0.1.1"]


def brute_force(subnets, seen):
    hosts = {ipaddress.IPv4Address(s) for s in seen if s and s != "bad"}
    out = set()
    for s in subnets:
        try:
            net = ipaddress.IPv4Network(s, strict=False)
        except ValueError:
            continue
        if net.prefixlen > 30:
            continue
        for h in hosts:
            if h in net and h not in (net.network_address, net.broadcast_address):
                out.add((s, str(net.network_address), net.prefixlen, str(h)))
    return out


def test_subnet_hosts_match_brute_force(spark):
    subnets = spark.createDataFrame([(s,) for s in SUBNETS], "cidr string")
    seen = spark.createDataFrame([(s,) for s in SEEN], "address string")
    got = {tuple(r)[:4] for r in N.subnet_hosts(subnets, seen).collect()}
    assert got == brute_force(SUBNETS, SEEN)


def test_subnet_summary_counts_hosts_inside(spark):
    cidrs = ["10.0.0.7/30", "10.1.0.0/22", "10.0.0.9/31", "x"]
    subnets = spark.createDataFrame([(s,) for s in cidrs], "cidr string")
    summary = {r["cidr"]: (r["hosts"], r["answering"], r["error"] is None)
               for r in N.subnet_summary(subnets, spark.createDataFrame([], "cidr string"))
               .collect()}
    assert summary == {"10.0.0.7/30": (2, 0, True), "10.1.0.0/22": (1022, 0, True),
                       "10.0.0.9/31": (0, 0, True), "x": (None, None, False)}


def test_commit_actions_pair_by_position_or_error(spark):
    reqs = spark.createDataFrame([(1, "a.txt,b/c.txt", "one,two"), (2, "a,b", "x"),
                                  (3, "a,", "x,"), (4, None, None)],
                                 "request_id bigint, files string, contents string")
    got = sorted((tuple(r) for r in C.commit_actions(reqs).collect()), key=repr)
    assert got == sorted([(1, 0, "update", "a.txt", "one", None),
                          (1, 1, "update", "b/c.txt", "two", None),
                          (2, None, None, None, None, "2 files but 1 contents"),
                          (3, 0, "update", "a", "x", None), (3, 1, "update", "", "", None),
                          (4, 0, "update", "", "", None)], key=repr)


def test_changed_files_statuses(spark):
    def enc(t):
        return base64.b64encode(t.encode()).decode()

    desired = spark.createDataFrame([(1, "main", "a", "same"), (1, "main", "b", "new"),
                                     (1, "main", "c", "x"), (1, "dev", "a", "same"),
                                     (2, "main", "d", "ü")],
                                    "project_id bigint, branch string, path string, content string")
    current = spark.createDataFrame([(1, "main", "a", enc("same")), (1, "main", "b", enc("old")),
                                     (1, "dev", "a", "%%%"), (2, "main", "d", enc("ü")[:2] + "\n" +
                                                                enc("ü")[2:])],
                                    "project_id bigint, branch string, path string, "
                                    "content_b64 string")
    got = {(r["project_id"], r["branch"], r["path"]): r["status"]
           for r in C.changed_files(desired, current).collect()}
    assert got == {(1, "main", "a"): "unchanged", (1, "main", "b"): "update",
                   (1, "main", "c"): "error", (1, "dev", "a"): "error",
                   (2, "main", "d"): "unchanged"}


def test_resolve_reviewers(spark):
    users = spark.createDataFrame([("ana", 7, 2), ("ana", 3, 1), ("bo", 9, 1)],
                                  "username string, user_id bigint, pos bigint")
    reqs = spark.createDataFrame([(1, "ana", "bo", "", "fix"), (2, "ana", "ana", "t", "m"),
                                  (3, "", None, None, "m"), (4, "zed", "Ana", "t", "m")],
                                 "request_id bigint, assignee string, reviewer string, "
                                 "title string, commit_message string")
    got = {r["request_id"]: (r["assignee_id"], r["reviewer_id"], r["title"], r["error"])
           for r in C.resolve_reviewers(reqs, users).collect()}
    assert got == {1: (3, 9, "fix", None), 2: (3, 3, "t", None), 3: (None, None, "m", None),
                   4: (None, None, "t", "unknown assignee: zed; unknown reviewer: Ana")}


address = st.integers(0, 1023).map(lambda i: f"10.0.{i // 256}.{i % 256}")
subnet = st.tuples(address, st.integers(20, 32)).map(lambda t: f"{t[0]}/{t[1]}")


@settings(max_examples=20, deadline=None)
@given(st.lists(subnet, min_size=1, max_size=6), st.lists(address, max_size=25))
def test_subnet_hosts_match_brute_force_on_generated_input(spark, cidrs, seen):
    subnets = spark.createDataFrame([(c,) for c in cidrs], "cidr string")
    observed = spark.createDataFrame([(a,) for a in seen], "address string")
    got = {tuple(r)[:4] for r in N.subnet_hosts(subnets, observed).collect()}
    assert got == brute_force(cidrs, seen)
