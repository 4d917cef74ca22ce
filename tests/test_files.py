"""File-store jobs on small built inventories, with brute-force models where useful."""

import datetime as dt
import hashlib
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetops.functions.decoders import chunk_text
from fleetops.operators import files as FS
from fleetops.operators import text as TX
from fleetops.plans.files import KUBE_RULES

ENTRIES = "root string, parts string, is_dir boolean, size bigint, modified timestamp, content binary"
T0 = dt.datetime(2024, 1, 1)


def inv(spark, items):
    """Inventory rows from (root, parts, content or None for a directory)."""
    rows = [(r, p, c is None, None if c is None else len(c), T0, c) for r, p, c in items]
    return spark.createDataFrame(rows, ENTRIES)


def test_text_chunks_example_and_law(spark):
    docs = spark.createDataFrame([(1, "aééb€c"), (2, "ab\n\n\r\nxyz"), (3, None), (4, "")],
                                 "doc_id bigint, text string")
    got = sorted(tuple(r) for r in TX.text_chunks(docs, 4).collect())
    assert got == [(1, 1, "aéé"), (1, 2, "b€"), (1, 3, "c"), (2, 1, "ab"), (2, 2, "\r"),
                   (2, 3, "xyz")]


@settings(max_examples=50, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab\n é€😀\r")), max_size=60),
       st.integers(min_value=1, max_value=9))
def test_chunks_rejoin_to_lines(text, width):
    chunks = chunk_text(text, width)
    assert "".join(chunks) == "".join(text.split("\n"))
    for c in chunks:
        assert c and "\n" not in c
        # A chunk is cut right after it reaches the width, never later.
        assert len(c[:-1].encode()) < width


def test_hidden_filter_and_counts(spark):
    e = inv(spark, [("r", "a", None), ("r", "a/x", b"1"), ("r", ".git", None),
                    ("r", ".git/y", b"2"), ("r", "b", b"3"), ("r", "c/..x", b"4"),
                    ("r", "c", None), ("r", "c/a.txt", b"5")])
    kept = sorted(r["parts"] for r in FS.hidden_filter(e).collect())
    assert kept == ["a", "a/x", "b", "c", "c/a.txt"]
    assert [tuple(r) for r in FS.tree_counts(e).collect()] == [("r", 2, 3)]
    assert [tuple(r) for r in FS.tree_counts(e, show_all=True).collect()] == [("r", 3, 5)]


def draw(parts_list):
    """Brute-force depth-first drawing of one root."""
    children = {}
    for p in parts_list:
        parent = p.rsplit("/", 1)[0] if "/" in p else ""
        children.setdefault(parent, []).append(p)
    lines = []

    def walk(parent, prefix):
        kids = sorted(children.get(parent, []), key=lambda p: p.rsplit("/", 1)[-1].encode())
        for i, p in enumerate(kids):
            last = i == len(kids) - 1
            lines.append((p.count("/") + 1, prefix + ("└── " if last else "├── ") +
                          p.rsplit("/", 1)[-1]))
            walk(p, prefix + ("    " if last else "│   "))

    walk("", "")
    return [(i + 1, d, line) for i, (d, line) in enumerate(lines)]


def test_tree_listing_matches_brute_force(spark):
    parts = ["a", "a/b", "a/b/c.txt", "a/b.txt", "a/a", "B", "a/b/d", "a/b/d/e", "z.txt", "é"]
    e = inv(spark, [("r", p, None if "." not in p else b"x") for p in parts] +
            [("r", "a/b.txt", b"x")])
    got = sorted((r["pos"], r["depth"], r["line"]) for r in FS.tree_listing(e).collect())
    assert got == draw(parts)


def test_photo_reverse_example(spark):
    e = inv(spark, [("r", f"film/roll-01/{n}", b"x") for n in
                    ["img_00.jpeg", "img_01.jpeg", "img_03.jpeg", "IMG_02.jpeg", "img_x.jpg"]])
    got = sorted((r["old_name"], r["new_name"]) for r in FS.photo_reverse(e).collect())
    assert got == [("img_00.jpeg", "img_02.jpeg"), ("img_01.jpeg", "img_01.jpeg")]


def test_photo_retime_orders_by_name(spark):
    e = inv(spark, [("r", "p/b.JPG", b"x"), ("r", "p/a.jpeg", b"x"), ("r", "p/c.png", b"x"),
                    ("r", "p/sub/d.jpg", b"x")])
    start = dt.datetime(2024, 3, 31, 0, 59, 59, tzinfo=dt.timezone.utc)
    got = sorted((r["album"], r["name"], r["i"], r["exif_time"])
                 for r in FS.photo_retime(e, start).collect())
    assert got == [("p", "a.jpeg", 0, "2024:03:31 01:59:59"),
                   ("p", "b.JPG", 1, "2024:03:31 03:00:00"),      # summer time starts
                   ("p/sub", "d.jpg", 0, "2024:03:31 01:59:59")]


def test_fingerprints_and_substitution(spark):
    page = "<a {hash app.min.js}> {hash missing.css} {hash } {hash x\ny} {hash open"
    e = inv(spark, [("r", "app.min.js", b"abc"), ("r", "LICENSE", b"abc"), ("r", ".env", b"abc"),
                    ("r", "index.html", page.encode()), ("r", "x\ny", b"abc")])
    fps = {r["path"]: (r["hash"], r["renamed"]) for r in FS.asset_fingerprints(e).collect()}
    assert fps["app.min.js"] == ("a9993e36", "app.min.a9993e36.js")
    assert fps["LICENSE"] == ("a9993e36", "LICENSE.a9993e36")
    assert fps[".env"] == ("a9993e36", ".a9993e36.env")
    out = FS.asset_substitute(e).collect()[0]
    missing = hashlib.sha1(b"missing.css").hexdigest()[:8]
    assert out["text"] == f"<a a9993e36> {missing} {{hash }} a9993e36 {{hash open"
    assert (out["n_replaced"], out["n_missing"]) == (3, 1)
    plan = sorted(tuple(r) for r in FS.asset_rename_plan(FS.asset_placeholders(e)).collect())
    assert plan == [("r", "app.min.js", "a9993e36", "app.min.a9993e36.js", 1),
                    ("r", "x\ny", "a9993e36", "x\ny.a9993e36", 1)]


def test_config_rewrite_rules(spark):
    cfg = ("server: https://0.0.0.0:6443\ncontext: k3d-defaults\n"
           "certificate-authority-data: QUJD\r\nuser: $1\\x\n")
    e = inv(spark, [("/srv/h1/x", "kube/config", cfg.encode()), ("/srv/h1/x", "etc/k", b"0.0.0.0")])
    got = FS.config_rewrite(e, KUBE_RULES).collect()
    assert len(got) == 1
    assert got[0]["text"] == ("server: https://h1.example.test:6443\ncontext: k3d-h1s\n"
                              "insecure-skip-tls-verify: true\nuser: $1\\x\n")


def test_config_snapshot_sorts_whole_lines(spark):
    env = b"b=2\nA=plain\n\nA1=one\na=low\nb=2\n"
    e = inv(spark, [("r", "etc/environment", env), ("r", "etc/environment.bak", b"z=1")])
    got = [tuple(r) for r in FS.config_snapshots(e, dt.datetime(2024, 6, 30, 23, 59, 1)).collect()]
    assert got == [("r", ".saved_env.2024-06-30_23-59-01", "A1=one\nA=plain\na=low\nb=2\nb=2\n")]


def test_repo_links(spark):
    links = ("https://git.example.test/grp/proj/-/raw/main/dir/a%20b,c.txt?x=1\n"
             "https://git.example.test/grp/proj/-/raw/main/dir/a%20b,c.txt?x=1\n\n"
             "https://git.example.test:8443/p/-/raw/feature x/f~$&+:=@.md\n"
             "https://git.example.test/p/-/raw/main\n"
             "https://git.example.test/p/blob/main/f\n"
             "https://git.example.test/p/-/raw/main/%zz\n")
    e = inv(spark, [("r", "docs/links.txt", links.encode())])
    got = {r["url"]: r for r in FS.repo_links(e).collect()}
    a = got["https://git.example.test/grp/proj/-/raw/main/dir/a%20b,c.txt?x=1"]
    assert (a["n"], a["project"], a["ref"], a["path"]) == (2, "grp/proj", "main", "dir/a b,c.txt")
    assert a["api_url"] == ("https://git.example.test/api/v4/projects/grp%2Fproj/repository/files/"
                            "dir%2Fa%20b%2Cc.txt/raw?ref=main")
    b = got["https://git.example.test:8443/p/-/raw/feature x/f~$&+:=@.md"]
    assert b["api_url"] == ("https://git.example.test:8443/api/v4/projects/p/repository/files/"
                            "f~$&+:=@.md/raw?ref=feature+x")
    for bad in ("https://git.example.test/p/-/raw/main", "https://git.example.test/p/blob/main/f",
                "https://git.example.test/p/-/raw/main/%zz"):
        assert got[bad]["error"] is not None and got[bad]["api_url"] is None


def tiff(order, ifd0_tags, gps_tags):
    """A minimal TIFF block: IFD0 with the given tags, and a GPS IFD when asked."""
    e = "<" if order == b"II" else ">"
    out = bytearray(order + struct.pack(e + "HI", 42, 8))
    tags = list(ifd0_tags)
    gps_off = 8 + 2 + 12 * (len(tags) + (1 if gps_tags is not None else 0)) + 4
    entries = [(t, 3, 1, 0) for t in tags]
    if gps_tags is not None:
        entries.append((0x8825, 4, 1, gps_off))
    out += struct.pack(e + "H", len(entries))
    for t, typ, cnt, val in entries:
        out += struct.pack(e + "HHII", t, typ, cnt, val)
    out += struct.pack(e + "I", 0)
    if gps_tags is not None:
        out += struct.pack(e + "H", len(gps_tags))
        for t in gps_tags:
            out += struct.pack(e + "HHII", t, 3, 1, 0)
        out += struct.pack(e + "I", 0)
    return bytes(out)


def jpeg(exif: bytes | None):
    body = b""
    if exif is not None:
        seg = b"Exif\x00\x00" + exif
        body = b"\xff\xe1" + struct.pack(">H", len(seg) + 2) + seg
    return b"\xff\xd8" + b"\xff\xe0\x00\x04ab" + body + b"\xff\xda\x00\x02" + b"\x00" * 8


def test_gps_audit_statuses(spark):
    files = {"found.jpg": jpeg(tiff(b"MM", [0x010F], [0x0001, 0x0002])),
             "found_le.JPG": jpeg(tiff(b"II", [], [0x0002])),
             "no_lat.jpg": jpeg(tiff(b"II", [0x010F], [0x0001])),
             "no_gps.jpg": jpeg(tiff(b"MM", [0x010F], None)),
             "no_exif.jpg": jpeg(None), "text.jpg": b"hello",
             "broken.jpg": jpeg(b"XX\x00\x2a"), "cut.jpg": jpeg(tiff(b"MM", [], [0x0002]))[:30],
             "skip.jpeg": jpeg(None), "skip.JpG": jpeg(None)}
    e = inv(spark, [("r", f"photos/{k}", v) for k, v in files.items()])
    got = {r["parts"].split("/")[-1]: r["status"] for r in FS.gps_audit(e).collect()}
    assert got == {"found.jpg": "found", "found_le.JPG": "found", "no_lat.jpg": "absent",
                   "no_gps.jpg": "absent", "no_exif.jpg": "error", "text.jpg": "error",
                   "broken.jpg": "error", "cut.jpg": "error"}


def test_yaml_scan_and_inventory_pages(spark):
    good = (b"Meta:\n  SchemaVersion: 3\nPage:\n  PrefixMD: |\n    # Servers\nServers:\n"
            b"  - Name: a|b\n    SSH: root@a\n  - Name: c\n")
    tabbed = b"Servers:\n\t- Name: a\n"
    e = inv(spark, [("r", "inventory/good.yml", good), ("r", "inventory/tab.yml", tabbed),
                    ("r", "inventory/empty.yml", b""), ("r", "inventory/x.yaml", good)])
    rows = sorted((tuple(r) for r in FS.yaml_scan(e).collect()), key=repr)
    assert ("r", "inventory/good.yml", 3, 0, "a|b", "root@a", None) in rows
    assert ("r", "inventory/good.yml", 3, 1, "c", "", None) in rows
    tab = [r for r in rows if r[1] == "inventory/tab.yml"]
    assert len(tab) == 1 and tab[0][6] is not None and tab[0][3] is None
    assert not [r for r in rows if r[1] in ("inventory/empty.yml", "inventory/x.yaml")]
    pages = {r["path"]: (r["markdown"], r["error"]) for r in FS.inventory_tables(e).collect()}
    assert pages["inventory/good.yml"] == (
        "# Servers\n\n\n| Name | SSH |\n|------|-----|\n| a|b | `root@a` |\n| c | `` |\n", None)
    assert pages["inventory/empty.yml"] == ("\n\n| Name | SSH |\n|------|-----|\n", None)
    assert pages["inventory/tab.yml"][0] is None and pages["inventory/tab.yml"][1]


def chunks_one_char_at_a_time(text, width):
    """The cutting rule stated directly: append characters, cut once the bytes reach width."""
    out = []
    for line in text.split("\n"):
        buf = ""
        for ch in line:
            buf += ch
            if len(buf.encode()) >= width:
                out.append(buf)
                buf = ""
        if buf:
            out.append(buf)
    return out


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \n\ré€😀\u0085 ")), max_size=80),
       st.integers(min_value=1, max_value=9))
def test_chunk_helper_matches_the_rule(text, width):
    assert chunk_text(text, width) == chunks_one_char_at_a_time(text, width)


def test_text_chunks_both_paths_match_the_rule(spark):
    texts = ["plain ascii line that is long enough\r\nsecond\n\nthird \u0085x",
             "ascii\rwith\tcontrols and a long tail " * 3, "mixé €uro 😀 line\nascii too",
             "x" * 101, "\n\n", "😀" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for width in (1, 4, 50):
        got = sorted(tuple(r) for r in TX.text_chunks(docs, width).collect())
        want = sorted((i, p + 1, c) for i, t in enumerate(texts)
                      for p, c in enumerate(chunks_one_char_at_a_time(t, width)))
        assert got == want


def test_publish_site_writes_pages_and_renamed_assets(spark, tmp_path):
    from fleetops.plans.files import publish_site

    e = inv(spark, [("/srv/h1/site", "app.js", b"abc"), ("/srv/h1/site", "img/logo.png", b"\x89PNG"),
                    ("/srv/h1/site", "index.html", b"<p>{hash app.js} {hash img/logo.png}"),
                    ("/srv/h1/site", "unused.css", b"x")])
    plan = {r["path"]: r["renamed"] for r in publish_site(e, str(tmp_path)).collect()}
    logo = hashlib.sha1(b"\x89PNG").hexdigest()[:8]
    assert plan == {"app.js": "app.a9993e36.js", "img/logo.png": f"img/logo.{logo}.png"}
    root = tmp_path / "assets" / "%2Fsrv%2Fh1%2Fsite"
    assert (root / "app.a9993e36.js").read_bytes() == b"abc"
    assert (root / "img" / f"logo.{logo}.png").read_bytes() == b"\x89PNG"
    page = tmp_path / "pages" / "%2Fsrv%2Fh1%2Fsite" / "index.html"
    assert page.read_text() == f"<p>a9993e36 {logo}"


name_st = st.sampled_from(["a", "b", "B", ".h", "a.txt", "é", "a b", "z", "..x"])


@settings(max_examples=20, deadline=None)
@given(st.sets(st.lists(name_st, min_size=1, max_size=4).map("/".join), max_size=15),
       st.booleans())
def test_tree_listing_matches_brute_force_on_generated_trees(spark, paths, show_all):
    # Every parent of a listed path is listed too, as in a real inventory.
    full = set()
    for p in paths:
        names = p.split("/")
        for i in range(1, len(names) + 1):
            full.add("/".join(names[:i]))
    dirs = {p.rsplit("/", 1)[0] for p in full if "/" in p}
    e = inv(spark, [("r", p, None if p in dirs else b"x") for p in sorted(full)])
    visible = [p for p in full if show_all or not any(n.startswith(".") for n in p.split("/"))]
    got = sorted((r["pos"], r["depth"], r["line"])
                 for r in FS.tree_listing(e, show_all=show_all).collect())
    assert got == draw(visible)
    counts = [tuple(r) for r in FS.tree_counts(e, show_all=show_all).collect()]
    want = ([("r", sum(p in dirs for p in visible), sum(p not in dirs for p in visible))]
            if visible else [])
    assert counts == want
