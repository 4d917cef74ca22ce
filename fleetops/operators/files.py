"""File-store analytics over a path inventory (one row per file or directory).

``parts`` is the path below ``root`` with names joined by '/'.  Hidden
names start with '.', and hiding a directory hides everything beneath it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.functions.paths import parent_path
from fleetops.functions.ranking import positions
from fleetops.functions.times import as_utc_datetime, zone_wall

# Connectors of a tree drawing: entry, last entry, ancestor bar, ancestor blank.
TEE, ELBOW, BAR, BLANK = "├── ", "└── ", "│   ", "    "

_HIDDEN = r"(^|/)\."


def name_of(parts: Column) -> Column:
    """Last name of a path."""
    return F.substring_index(parts, "/", -1)


def parent_of(parts: Column) -> Column:
    """Path without its last name and the '/' before it; '' at the top."""
    return parent_path(parts)


def hidden_filter(entries: DataFrame, show_all: bool = False) -> DataFrame:
    """Drop entries with any hidden name in their path, unless ``show_all``."""
    return entries if show_all else entries.where(~F.col("parts").rlike(_HIDDEN))


def extension_filter(entries: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Photo files: '.jpg'/'.JPG' exactly, or '.jpg'/'.jpeg' in any letter case."""
    name = name_of(F.col("parts"))
    if case_sensitive:
        cond = name.endswith(".jpg") | name.endswith(".JPG")
    else:
        cond = F.lower(name).rlike(r"\.jpe?g\z")
    return (entries.where(~F.col("is_dir")).withColumn("name", name).where(cond)
            .select("root", "parts", "name"))


def tree_counts(entries: DataFrame, show_all: bool = False) -> DataFrame:
    """Directories and files per root, the root itself not counted."""
    return (hidden_filter(entries, show_all).groupBy("root")
            .agg(F.count_if(F.col("is_dir")).alias("dirs"),
                 F.count_if(~F.col("is_dir")).alias("files")))


def tree_listing(entries: DataFrame, show_all: bool = False) -> DataFrame:
    """Depth-first drawing of every root: position, depth and line per entry.

    Siblings are ordered by name in binary order, which makes the drawing's
    order the order of the name arrays.  Whether an entry is its parent's
    last child comes from a per-directory ``max(name)``; the bars in front
    of a line come from the entry's ancestors, exploded and joined to that
    same table, then regrouped per entry (one small array per entry).
    """
    e = (hidden_filter(entries, show_all).select("root", "parts").distinct()
         .withColumn("names", F.split("parts", "/", -1))
         .withColumn("parent", parent_of(F.col("parts")))
         .withColumn("name", name_of(F.col("parts"))))
    last = (e.groupBy("root", "parent").agg(F.max("name").alias("_last"))
            .select("root", F.col("parent").alias("dir"), "_last"))
    e = (e.join(last.withColumnRenamed("dir", "parent"), ["root", "parent"], "inner")
         .withColumn("is_last", F.col("name") == F.col("_last")).drop("_last"))
    anc = e.select("root", "parts", F.posexplode(F.slice(
        "names", 1, F.greatest(F.size("names") - 1, F.lit(0)))).alias("i", "_n"),
        "names")
    anc = anc.select("root", "parts", "i",
                     F.array_join(F.slice("names", 1, F.col("i") + 1), "/").alias("apath"))
    flags = e.select("root", F.col("parts").alias("apath"), F.col("is_last").alias("a_last"))
    bars = (anc.join(flags, ["root", "apath"], "left")
            .groupBy("root", "parts")
            .agg(F.array_sort(F.collect_list(F.struct("i", "a_last"))).alias("a")))
    drawn = e.join(bars, ["root", "parts"], "left")
    prefix = F.coalesce(F.array_join(F.transform(
        F.col("a"), lambda x: F.when(x.getField("a_last"), F.lit(BLANK)).otherwise(F.lit(BAR))),
        ""), F.lit(""))
    line = F.concat(prefix, F.when(F.col("is_last"), F.lit(ELBOW)).otherwise(F.lit(TEE)),
                    F.col("name"))
    drawn = drawn.select("root", "names", F.size("names").cast("int").alias("depth"),
                         line.alias("line"))
    return positions(drawn, ["root"], ["names"]).select("root", "pos", "depth", "line")


def photo_retime(entries: DataFrame, start, tz: str = "Europe/Prague") -> DataFrame:
    """New capture times: within each folder, photo i (name order) gets start + i s.

    ``exif_time`` is the new time on the wall clock of ``tz``.
    """
    start_ts = F.lit(as_utc_datetime(start))
    photos = (entries.where(~F.col("is_dir"))
              .withColumn("name", name_of(F.col("parts")))
              .where(F.lower(F.col("name")).rlike(r"\.jpe?g\z"))
              .select("root", parent_of(F.col("parts")).alias("album"), "name"))
    ranked = positions(photos, ["root", "album"], ["name"], "i").withColumn(
        "i", F.col("i") - 1)
    new_ts = F.timestamp_add("SECOND", F.col("i"), start_ts)
    wall = zone_wall(new_ts, tz)
    return ranked.select("root", "album", "name", "i", new_ts.alias("new_ts"),
                         F.date_format(wall, "yyyy:MM:dd HH:mm:ss").alias("exif_time"))


def photo_reverse(entries: DataFrame) -> DataFrame:
    """Rename plan that reverses scanned film photos ``img_NN.jpeg`` per album.

    ``count`` is every file named img_*.jpeg in the album; only names that
    are exactly ``img_`` + a zero-padded (two or more digits) index below
    that count are renamed, to ``count - 1 - index`` in the same form.
    """
    files = (entries.where(~F.col("is_dir"))
             .select("root", parent_of(F.col("parts")).alias("album"),
                     name_of(F.col("parts")).alias("old_name"))
             .where(F.col("old_name").startswith("img_") & F.col("old_name").endswith(".jpeg")))
    counts = files.groupBy("root", "album").agg(F.count(F.lit(1)).alias("count"))
    idx = F.regexp_extract("old_name", r"^img_([0-9]{2,})\.jpeg\z", 1)
    exact = files.withColumn("idx", F.when(idx != "", idx.try_cast("long")))
    exact = exact.where(F.col("idx").isNotNull() & (
        F.format_string("img_%02d.jpeg", F.col("idx")) == F.col("old_name")))
    plan = exact.join(counts, ["root", "album"], "inner").where(F.col("idx") < F.col("count"))
    return plan.select("root", "album", "old_name",
                       F.format_string("img_%02d.jpeg", F.col("count") - 1 - F.col("idx"))
                       .alias("new_name"))


def asset_fingerprints(entries: DataFrame) -> DataFrame:
    """First 8 hex digits of each file's SHA-1 and its ``stem.hash.ext`` name."""
    files = entries.where(~F.col("is_dir"))
    ext = F.regexp_extract("parts", r"(\.[^./]+)\z", 1)
    h = F.substring(F.sha1(F.col("content")), 1, 8)
    stem = F.regexp_replace("parts", r"\.[^./]+\z", "")
    return files.select("root", F.col("parts").alias("path"), h.alias("hash"),
                        F.concat(stem, F.lit("."), h, ext).alias("renamed"))


_PLACEHOLDER = r"\{hash ([^}]+)\}"


def asset_placeholders(entries: DataFrame) -> DataFrame:
    """Every ``{hash path}`` placeholder of every '.html' page, with its fingerprint.

    The fingerprint is that of the file of the same root whose parts equal
    the placeholder's path, or the SHA-1 of the path text when none exists.
    """
    pages = (entries.where(~F.col("is_dir") & F.col("parts").endswith(".html"))
             .select("root", F.col("parts").alias("page"),
                     F.col("content").cast("string").alias("text")))
    # Outer form: no inferred "has placeholders" filter re-running the regex.
    refs = pages.select("root", "page", F.posexplode_outer(
        F.regexp_extract_all("text", F.lit(_PLACEHOLDER), 1)).alias("k", "path")).where(
        F.col("path").isNotNull())
    # Files are hashed in their scan tasks; only fingerprint rows are shuffled.
    fps = asset_fingerprints(entries).select("root", "path", F.col("hash").alias("_fh"),
                                           "renamed")
    refs = refs.join(fps, ["root", "path"], "left")
    return refs.select("root", "page", "k", "path", "renamed",
                       F.col("_fh").isNull().alias("missing"),
                       F.coalesce("_fh", F.substring(F.sha1(F.encode("path", "UTF-8")), 1, 8))
                       .alias("hash"))


def asset_substitute(entries: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Pages with every placeholder replaced by its asset's fingerprint.

    A page is cut at its placeholders; the pieces are interleaved with the
    fingerprints, gathered per page in placeholder order.  ``refs`` are the
    entries' placeholders where they are stored already.
    """
    pages = (entries.where(~F.col("is_dir") & F.col("parts").endswith(".html"))
             .select("root", F.col("parts").alias("path"),
                     F.col("content").cast("string").alias("text")))
    refs = asset_placeholders(entries) if refs is None else refs
    per_page = (refs.groupBy("root", F.col("page").alias("path"))
                .agg(F.array_sort(F.collect_list(F.struct("k", "hash"))).alias("hs"),
                     F.count_if("missing").cast("int").alias("n_missing")))
    joined = pages.join(per_page, ["root", "path"], "left")
    pieces = F.split(F.col("text"), _PLACEHOLDER, -1)
    hs = F.coalesce(F.col("hs"), F.array())
    filled = F.concat(F.array_join(F.zip_with(
        F.slice(pieces, 1, F.size(hs)), hs, lambda p, h: F.concat(p, h.getField("hash"))), ""),
        F.element_at(pieces, -1))
    text = F.when(F.size(hs) == 0, F.col("text")).otherwise(filled)
    return joined.select("root", "path", text.alias("text"),
                         F.size(hs).cast("int").alias("n_replaced"),
                         F.coalesce("n_missing", F.lit(0)).cast("int").alias("n_missing"))


def asset_rename_plan(refs: DataFrame) -> DataFrame:
    """Assets that exist among the placeholders: path, hash, renamed path and referring pages."""
    return (refs.where(~F.col("missing")).groupBy("root", "path")
            .agg(F.any_value("hash").alias("hash"), F.any_value("renamed").alias("renamed"),
                 F.count_distinct("page").alias("pages")))


def host_of(root: Column) -> Column:
    """Second name of a root path: '/srv/h1/x' gives 'h1'."""
    return F.try_element_at(F.split(F.regexp_replace(root, "^/", ""), "/"), F.lit(2))


def _regex_literal(text: Column) -> Column:
    """Escape '\\' and '$' so a value is literal in a regex replacement."""
    return F.regexp_replace(text, r"([\\$])", r"\\$1")


def config_rewrite(entries: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Apply ordered (literal|regex, pattern, replacement) rules to kube configs.

    ``{host}`` in a replacement stands for the host of the file's root; the
    rest of the replacement is literal.
    """
    files = (entries.where(~F.col("is_dir") & F.col("parts").startswith("kube/"))
             .select("root", F.col("parts").alias("path"),
                     F.col("content").cast("string").alias("text"),
                     host_of(F.col("root")).alias("host")))
    text = F.col("text")
    for kind, pattern, replacement in rules:
        pieces = replacement.split("{host}")
        if kind == "literal":
            rep = F.lit(pieces[0])
            for p in pieces[1:]:
                rep = F.concat(rep, F.coalesce(F.col("host"), F.lit("")), F.lit(p))
            text = F.replace(text, F.lit(pattern), rep)
        elif kind == "regex":
            rep = _regex_literal(F.lit(pieces[0]))
            for p in pieces[1:]:
                rep = F.concat(rep, _regex_literal(F.coalesce(F.col("host"), F.lit(""))),
                               _regex_literal(F.lit(p)))
            text = F.regexp_replace(text, F.lit(pattern), rep)
        else:
            raise ValueError(f"rule kind must be literal or regex: {kind}")
    return files.select("root", "path", text.alias("text"))


def config_snapshots(entries: DataFrame, as_of) -> DataFrame:
    """Saved environment per host: sorted non-empty lines, final newline, dated name."""
    stamp = as_utc_datetime(as_of).strftime("%Y-%m-%d_%H-%M-%S")
    files = entries.where(~F.col("is_dir") & (F.col("parts") == "etc/environment"))
    lines = F.filter(F.split(F.col("content").cast("string"), "\n", -1), lambda x: x != "")
    return files.select("root", F.lit(f".saved_env.{stamp}").alias("name"),
                        F.concat(F.array_join(F.array_sort(lines), "\n"), F.lit("\n"))
                        .alias("text"))


def _path_escape(text: Column) -> Column:
    """Percent-encode UTF-8 bytes except A-Z a-z 0-9 - . _ ~ $ & + : = @."""
    enc = F.url_encode(text)
    for a, b in [("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%24", "$"), ("%26", "&"),
                 ("%2B", "+"), ("%3A", ":"), ("%3D", "="), ("%40", "@")]:
        enc = F.replace(enc, F.lit(a), F.lit(b))
    return enc


def _query_escape(text: Column) -> Column:
    """Form-encode: keep A-Z a-z 0-9 - . _ ~, space as '+', the rest %XX."""
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"),
                     F.lit("~"))


_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)"


def repo_links(entries: DataFrame) -> DataFrame:
    """Distinct raw-file links of hosts' link files as API download URLs."""
    files = entries.where(~F.col("is_dir") & (F.col("parts") == "docs/links.txt"))
    lines = files.select(F.explode_outer(F.split(F.col("content").cast("string"), "\n", -1))
                         .alias("url")).where(F.col("url") != "")
    links = lines.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    ok_url = F.col("url").rlike(_URL)
    scheme = F.regexp_extract("url", _URL, 1)
    # A user name or password in the link never reaches the result.
    host = F.substring_index(F.regexp_extract("url", _URL, 2), "@", -1)
    raw_path = F.regexp_extract("url", _URL, 3)
    decoded = F.try_url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B")))
    # Literal characters are whole, so the decoded path is UTF-8 exactly when
    # every run of %XX escapes is; otherwise the path has no faithful text.
    runs = F.regexp_extract_all(raw_path, F.lit("(%[0-9A-Fa-f]{2})+"), 0)
    utf8 = F.forall(runs, lambda r: F.is_valid_utf8(
        F.unhex(F.replace(r, F.lit("%"), F.lit(""))).cast("string")))
    parsed = links.select("url", "n", scheme.alias("scheme"), host.alias("host"),
                          F.when(ok_url & utf8, decoded).alias("p"))
    cut = F.instr(F.col("p"), "/-/raw/")
    project = F.regexp_replace(F.substring(F.col("p"), F.lit(1), cut - 1), "^/", "")
    rest = F.expr("substring(p, instr(p, '/-/raw/') + 7)")
    ok = F.col("p").isNotNull() & (cut > 0) & (F.instr(rest, "/") > 0) & (F.col("host") != "")
    ref = F.substring_index(rest, "/", 1)
    path = F.expr("substring(substring(p, instr(p, '/-/raw/') + 7), "
                  "instr(substring(p, instr(p, '/-/raw/') + 7), '/') + 1)")
    api = F.concat(F.col("scheme"), F.lit("://"), F.col("host"), F.lit("/api/v4/projects/"),
                   _path_escape(project), F.lit("/repository/files/"), _path_escape(path),
                   F.lit("/raw?ref="), _query_escape(ref))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select("url", "n", when_ok(project).alias("project"),
                         when_ok(ref).alias("ref"), when_ok(path).alias("path"),
                         when_ok(api).alias("api_url"),
                         F.when(~ok, F.when(F.col("p").isNull(),
                                            F.lit("not a valid URL or escapes are not UTF-8"))
                                .when(cut == 0, F.lit("no /-/raw/ in path"))
                                .otherwise(F.lit("no path after ref"))).alias("error"))


def file_scan(entries: DataFrame, roots: list[str] | None = None) -> DataFrame:
    """Files (hidden ones too) below the given roots with path, size, time, bytes."""
    files = entries.where(~F.col("is_dir"))
    if roots:
        files = files.where(F.col("root").isin(list(roots)))
    return files.select("root", F.concat(F.col("root"), F.lit("/"), F.col("parts")).alias("path"),
                        "size", "modified", "content")



def yaml_documents(entries: DataFrame) -> DataFrame:
    """Every '.yml' file parsed into its server-list shape (or an error)."""
    from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField,
                                   StructType)

    from fleetops.functions.decoders import server_list_json

    shape = StructType([
        StructField("schema_version", IntegerType()), StructField("prefix_md", StringType()),
        StructField("servers", ArrayType(StructType([StructField("name", StringType()),
                                                     StructField("ssh", StringType())]))),
        StructField("error", StringType())])
    files = (entries.where(~F.col("is_dir") & name_of(F.col("parts")).endswith(".yml"))
             .select("root", F.col("parts").alias("path"),
                     F.when(F.is_valid_utf8(F.col("content").cast("string")),
                            F.col("content").cast("string")).alias("text")))
    parsed = files.select("root", "path", F.from_json(server_list_json(F.col("text")), shape)
                          .alias("d"))
    return parsed.select("root", "path", "d.*")


def yaml_scan(entries: DataFrame) -> DataFrame:
    """One row per server of every server-list file; one error row per bad file.

    Each file is parsed once: a parsed file becomes the array of its server
    rows, a bad file a one-element array holding its error row, and a single
    explode turns both into rows (a file without servers gives none).
    """
    docs = yaml_documents(entries)
    servers = F.transform(F.coalesce("servers", F.array()), lambda s, i: F.struct(
        F.col("schema_version").alias("schema_version"), i.cast("int").alias("pos"),
        s.getField("name").alias("name"), s.getField("ssh").alias("ssh"),
        F.lit(None).cast("string").alias("error")))
    failed = F.array(F.struct(
        F.lit(None).cast("int").alias("schema_version"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("ssh"),
        F.col("error").alias("error")))
    rows = F.when(F.col("error").isNull(), servers).otherwise(failed)
    return docs.select("root", "path", F.explode(rows).alias("r")).select("root", "path", "r.*")


def inventory_tables(entries: DataFrame) -> DataFrame:
    """Markdown inventory page of every server-list file, servers in file order."""
    docs = yaml_documents(entries)
    rows = F.array_join(F.transform(F.coalesce("servers", F.array()), lambda s: F.concat(
        F.lit("| "), s.getField("name"), F.lit(" | `"), s.getField("ssh"), F.lit("` |\n"))), "")
    md = F.concat(F.col("prefix_md"), F.lit("\n\n| Name | SSH |\n|------|-----|\n"), rows)
    return docs.select("root", "path", F.when(F.col("error").isNull(), md).alias("markdown"),
                       "error")


def gps_audit(entries: DataFrame) -> DataFrame:
    """'found', 'absent' or 'error' for the GPS latitude of every .jpg/.JPG file.

    The cheap name test runs first in Spark, so only photo bytes cross into
    the Python decoder.
    """
    from fleetops.functions.decoders import gps_status_udf

    ext = F.regexp_extract(name_of(F.col("parts")), r"(\.[^.]*)\z", 1)
    photos = entries.where(~F.col("is_dir") & ext.isin(".jpg", ".JPG"))
    return photos.select("root", "parts", gps_status_udf(F.col("content")).alias("status"))


def scan_report(files: DataFrame) -> DataFrame:
    """Files and bytes of a file scan, one row (0 and 0 when nothing was found)."""
    return files.agg(F.count(F.lit(1)).alias("files"),
                     F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))
