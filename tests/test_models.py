"""Jobs against direct Python statements of their rules, on generated inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetops.operators import files as FS

INDEX = ("repo string, chart string, version string, app_version string, created timestamp, "
         "digest string, urls string")
VALID = re.compile(r"v?(\d+)(?:\.(\d+))?(?:\.(\d+))?(?:-([0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*))?"
                   r"(?:\+([0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*))?")


def semver_cmp(a: str, b: str) -> int:
    """SemVer 2.0.0 precedence of two valid versions, then the raw text."""
    ma, mb = VALID.fullmatch(a), VALID.fullmatch(b)
    na = [int(ma.group(i) or 0) for i in (1, 2, 3)]
    nb = [int(mb.group(i) or 0) for i in (1, 2, 3)]
    if na != nb:
        return -1 if na < nb else 1
    pa, pb = ma.group(4), mb.group(4)
    if pa != pb:
        if pa is None or pb is None:
            return 1 if pa is None else -1
        for x, y in zip(pa.split("."), pb.split(".")):
            if x == y:
                continue
            if x.isdigit() and y.isdigit():
                if int(x) != int(y):
                    return -1 if int(x) < int(y) else 1
                continue
            if x.isdigit() != y.isdigit():
                return -1 if x.isdigit() else 1
            return -1 if x < y else 1
        if len(pa.split(".")) != len(pb.split(".")):
            return -1 if len(pa.split(".")) < len(pb.split(".")) else 1
    return (a > b) - (a < b)


ident = st.sampled_from(["0", "1", "2", "10", "01", "rc", "alpha", "beta", "x-y", "RC"])
version = st.builds(
    lambda v, a, b, c, pre, build: f"{v}{a}" + (f".{b}" if b is not None else "") +
    (f".{c}" if c is not None and b is not None else "") +
    (f"-{'.'.join(pre)}" if pre else "") + (f"+{'.'.join(build)}" if build else ""),
    st.sampled_from(["", "v"]), st.integers(0, 12), st.one_of(st.none(), st.integers(0, 12)),
    st.one_of(st.none(), st.integers(0, 12)), st.lists(ident, max_size=3),
    st.lists(ident, max_size=2))
junk = st.sampled_from(["latest", "", " 1.0.0", "1.2.3.4", "1.0.0-", "v", "1..2"])


ENTRIES = ("root string, parts string, is_dir boolean, size bigint, modified timestamp, "
           "content binary")


def reverse_model(names):
    count = sum(1 for n in names if n.startswith("img_") and n.endswith(".jpeg"))
    out = {}
    for n in names:
        m = re.fullmatch(r"img_(\d{2,})\.jpeg", n)
        if m and f"img_{int(m.group(1)):02d}.jpeg" == n and int(m.group(1)) < count:
            out[n] = f"img_{count - 1 - int(m.group(1)):02d}.jpeg"
    return out


@settings(max_examples=25, deadline=None)
@given(st.sets(st.one_of(
    st.integers(0, 14).map(lambda i: f"img_{i:02d}.jpeg"),
    st.integers(0, 14).map(lambda i: f"img_{i}.jpeg"),
    st.integers(100, 102).map(lambda i: f"img_{i}.jpeg"),
    st.sampled_from(["IMG_01.jpeg", "img_01 copy.jpeg", "img_00.jpg", "img_007.jpeg", "x.jpeg"])),
    max_size=12))
def test_photo_reverse_follows_the_rule(spark, names):
    t = dt.datetime(2024, 1, 1)
    rows = [("r", f"film/{n}", False, 1, t, b"x") for n in names] + [("r", "film", True, None, t,
                                                                      None)]
    got = {r["old_name"]: r["new_name"]
           for r in FS.photo_reverse(spark.createDataFrame(rows, ENTRIES)).collect()}
    assert got == reverse_model(names)


def tags_model(builds):
    """Per project in seq order: N resets to 0 whenever the date differs from the last build's."""
    out, last = {}, {}
    for project, seq, day in sorted(set(builds), key=lambda b: (b[0], b[1])):
        prev_day, n = last.get(project, (None, -1))
        n = n + 1 if day == prev_day else 0
        last[project] = (day, n)
        out[(project, seq)] = f"{day.isoformat()}.{n}"
    return out


def link_model(url):
    """(project, ref, path, api_url) of a raw-file link, or None when it is not one."""
    from urllib.parse import quote, quote_plus, unquote_to_bytes

    m = re.match(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)", url)
    if not m or not m.group(2):
        return None
    raw_path = m.group(3)
    if re.search(r"%(?![0-9A-Fa-f]{2})", raw_path):
        return None
    try:
        path = unquote_to_bytes(raw_path).decode("utf-8")
    except UnicodeDecodeError:
        return None
    cut = path.find("/-/raw/")
    if cut < 0:
        return None
    project, rest = path[:cut].removeprefix("/"), path[cut + 7:]
    if "/" not in rest:
        return None
    ref, file_path = rest.split("/", 1)

    def e(s):
        return quote(s, safe="-._~$&+:=@")

    api = (f"{m.group(1)}://{m.group(2)}/api/v4/projects/{e(project)}/repository/files/"
           f"{e(file_path)}/raw?ref={quote_plus(ref, safe='-._~')}")
    return project, ref, file_path, api


segment = st.lists(st.sampled_from(list("ab-_.~ é+%2F0") + ["%20", "%zz", "%C3%A9"]),
                   min_size=1, max_size=6).map("".join)
link = st.builds(lambda host, proj, ref, path, q: f"https://{host}/{proj}/-/raw/{ref}/{path}{q}",
                 st.sampled_from(["git.example.test", "git.example.test:8443"]),
                 st.lists(segment, min_size=1, max_size=2).map("/".join), segment,
                 st.lists(segment, min_size=1, max_size=2).map("/".join),
                 st.sampled_from(["", "?x=1", "#top"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(link, st.sampled_from(["https://h/p/blob/main/f", "nonsense",
                                                 "https://h/p/-/raw/main"])),
                min_size=1, max_size=8))
def test_repo_links_follow_the_rule(spark, lines):
    lines = [x for x in lines if "\n" not in x]
    content = "\n".join(lines).encode()
    e = spark.createDataFrame([("r", "docs/links.txt", False, len(content), dt.datetime(2024, 1, 1),
                                content)], ENTRIES)
    got = {r["url"]: (r["n"], None if r["error"] else (r["project"], r["ref"], r["path"],
                                                        r["api_url"]))
           for r in FS.repo_links(e).collect()}
    want = {u: (lines.count(u), link_model(u)) for u in set(lines) if u}
    assert got == want
