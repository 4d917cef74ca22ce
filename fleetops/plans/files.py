"""File-store jobs over the hosts' path inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.operators import files as FS
from fleetops.session import work_path
from fleetops.sinks.files import write_documents
from fleetops.sinks.tables import write_table
from fleetops.sources.tables import read_table

# Start time of the standard photo retiming plan, and the zone it is shown in.
RETIME_START = dt.datetime(2024, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
RETIME_ZONE = "Europe/Prague"
# Time stamped into the names of the standard environment snapshots.
SNAPSHOT_AS_OF = dt.datetime(2024, 6, 30, 23, 59, 0, tzinfo=dt.timezone.utc)
# Rewrite rules of the standard cluster-config rewrite: (kind, pattern, replacement).
KUBE_RULES = [("literal", "0.0.0.0", "{host}.example.test"),
              ("regex", "k3d-(default|training)", "k3d-{host}"),
              ("regex", r"certificate-authority-data: [^\n]+", "insecure-skip-tls-verify: true")]


def _entries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "path_entries")


def hidden_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Path inventory without hidden entries."""
    return FS.hidden_filter(_entries(spark, tables))


def extension_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Photo files by the exact-case rule."""
    return FS.extension_filter(_entries(spark, tables))


def tree_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Directories and files per root, hidden entries excluded."""
    return FS.tree_counts(_entries(spark, tables))


def tree_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Tree drawing of every root, hidden entries excluded."""
    return FS.tree_listing(_entries(spark, tables))


def photo_retime(spark: SparkSession, tables: str) -> DataFrame:
    """Capture-time plan for every photo folder."""
    return FS.photo_retime(_entries(spark, tables), RETIME_START, RETIME_ZONE)


def photo_reverse(spark: SparkSession, tables: str) -> DataFrame:
    """Rename plan reversing every film album."""
    return FS.photo_reverse(_entries(spark, tables))


def asset_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint manifest of every file."""
    return FS.asset_fingerprints(_entries(spark, tables))


def asset_substitute(spark: SparkSession, tables: str) -> DataFrame:
    """Every site page with its placeholders filled in."""
    return FS.asset_substitute(_entries(spark, tables))


def publish_site(entries: DataFrame, folder: str) -> DataFrame:
    """Store the placeholders and the rename plan, then write the pages and the renamed assets.

    Substituted pages go to ``folder/pages/<root>/<path>``; every referenced
    asset that exists is copied with its bytes to
    ``folder/assets/<root>/<renamed path>``.  Returns the stored plan.
    """
    refs = write_table(FS.asset_placeholders(entries), f"{folder}/placeholders")
    plan = write_table(FS.asset_rename_plan(refs), f"{folder}/plan")
    pages = write_table(FS.asset_substitute(entries, refs), f"{folder}/substituted")
    write_documents(pages, ["root", "path"], "text", f"{folder}/pages", suffix="",
                    nest_last=True)
    assets = plan.join(entries.where(~F.col("is_dir")).select(
        "root", F.col("parts").alias("path"), "content"), ["root", "path"], "inner")
    write_documents(assets.select("root", "renamed", "content"), ["root", "renamed"], "content",
                    f"{folder}/assets", suffix="", nest_last=True)
    return plan


def asset_rename_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Publishing plan of every site: stored, with its pages and renamed assets written."""
    return publish_site(_entries(spark, tables), work_path(spark, "asset-publish"))


def config_rewrite(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster configs of every host with the standard rules applied."""
    return FS.config_rewrite(_entries(spark, tables), KUBE_RULES)


def config_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted environment snapshot of every host."""
    return FS.config_snapshots(_entries(spark, tables), SNAPSHOT_AS_OF)


def repo_links(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated manifest of API download URLs from the hosts' link files."""
    return FS.repo_links(_entries(spark, tables))


def file_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every file of every root."""
    return FS.file_scan(_entries(spark, tables))


def file_scan_report(spark: SparkSession, tables: str) -> DataFrame:
    """Number of files and bytes the file scan reads."""
    return FS.scan_report(FS.file_scan(_entries(spark, tables)))


_NAME = "regexp_extract(parts, '[^/]*$')"
_PARENT = "CASE WHEN strpos(parts, '/') > 0 THEN regexp_extract(parts, '^(.*)/', 1) ELSE '' END"
_VISIBLE = "NOT regexp_matches(parts, '(^|/)\\.')"

FILE_SCAN_REPORT_SQL = """
SELECT count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM path_entries WHERE NOT is_dir
"""

HIDDEN_FILTER_SQL = f"SELECT * FROM path_entries WHERE {_VISIBLE}"

EXTENSION_FILTER_SQL = f"""
SELECT root, parts, {_NAME} AS name FROM path_entries
WHERE NOT is_dir AND (ends_with({_NAME}, '.jpg') OR ends_with({_NAME}, '.JPG'))
"""

TREE_COUNTS_SQL = f"""
SELECT root, count(*) FILTER (WHERE is_dir) AS dirs, count(*) FILTER (WHERE NOT is_dir) AS files
FROM path_entries WHERE {_VISIBLE} GROUP BY root
"""

TREE_LISTING_SQL = f"""
WITH e AS (SELECT DISTINCT root, parts FROM path_entries WHERE {_VISIBLE}),
n AS (SELECT root, parts, string_split(parts, '/') AS names, {_PARENT} AS parent, {_NAME} AS name FROM e),
l AS (SELECT *, name = max(name) OVER (PARTITION BY root, parent) AS is_last FROM n),
a AS (SELECT l.root, l.parts, t.i, array_to_string(l.names[1:t.i], '/') AS apath
      FROM l, range(1, len(l.names)) t(i)),
b AS (SELECT a.root, a.parts,
             string_agg(CASE WHEN f.is_last THEN '    ' ELSE '│   ' END, '' ORDER BY a.i) AS prefix
      FROM a JOIN l f ON f.root = a.root AND f.parts = a.apath GROUP BY a.root, a.parts)
SELECT l.root, row_number() OVER (PARTITION BY l.root ORDER BY l.names) AS pos,
       CAST(len(l.names) AS INTEGER) AS depth,
       coalesce(b.prefix, '') || CASE WHEN l.is_last THEN '└── ' ELSE '├── ' END || l.name AS line
FROM l LEFT JOIN b ON l.root = b.root AND l.parts = b.parts
"""

PHOTO_RETIME_SQL = f"""
WITH p AS (SELECT root, {_PARENT} AS album, {_NAME} AS name FROM path_entries
           WHERE NOT is_dir AND regexp_matches(lower({_NAME}), '\\.jpe?g$')),
r AS (SELECT *, row_number() OVER (PARTITION BY root, album ORDER BY name) - 1 AS i FROM p)
SELECT root, album, name, i,
       TIMESTAMPTZ '{RETIME_START.strftime("%Y-%m-%d %H:%M:%S")}+00' + to_seconds(i) AS new_ts,
       strftime((TIMESTAMPTZ '{RETIME_START.strftime("%Y-%m-%d %H:%M:%S")}+00' + to_seconds(i)) AT TIME ZONE '{RETIME_ZONE}',
                '%Y:%m:%d %H:%M:%S') AS exif_time
FROM r
"""

PHOTO_REVERSE_SQL = f"""
WITH f AS (SELECT root, {_PARENT} AS album, {_NAME} AS old_name FROM path_entries
           WHERE NOT is_dir AND starts_with({_NAME}, 'img_') AND ends_with({_NAME}, '.jpeg')),
c AS (SELECT root, album, count(*) AS cnt FROM f GROUP BY root, album),
x AS (SELECT f.*, TRY_CAST(regexp_extract(old_name, '^img_([0-9]{{2,}})\\.jpeg$', 1) AS BIGINT) AS idx FROM f)
SELECT x.root, x.album, x.old_name, printf('img_%02d.jpeg', c.cnt - 1 - x.idx) AS new_name
FROM x JOIN c ON x.root = c.root AND x.album = c.album
WHERE x.idx IS NOT NULL AND printf('img_%02d.jpeg', x.idx) = x.old_name AND x.idx < c.cnt
"""

_EXT = "regexp_extract(parts, '(\\.[^./]+)$', 1)"

ASSET_FINGERPRINTS_SQL = f"""
SELECT root, parts AS path, substr(sha1(content), 1, 8) AS hash,
       regexp_replace(parts, '\\.[^./]+$', '') || '.' || substr(sha1(content), 1, 8) || {_EXT} AS renamed
FROM path_entries WHERE NOT is_dir
"""

ASSET_RENAME_PLAN_SQL = f"""
WITH pages AS (SELECT root, parts AS page, decode(content) AS text FROM path_entries
               WHERE NOT is_dir AND ends_with(parts, '.html')),
refs AS (SELECT root, page, unnest(regexp_extract_all(text, '\\{{hash ([^}}]+)\\}}', 1)) AS path FROM pages),
fp AS ({ASSET_FINGERPRINTS_SQL})
SELECT r.root, r.path, any_value(fp.hash) AS hash, any_value(fp.renamed) AS renamed,
       count(DISTINCT r.page) AS pages
FROM refs r JOIN fp ON r.root = fp.root AND r.path = fp.path GROUP BY r.root, r.path
"""

CONFIG_REWRITE_SQL = """
WITH f AS (SELECT root, parts AS path, decode(content) AS text,
                  split_part(regexp_replace(root, '^/', ''), '/', 2) AS host
           FROM path_entries WHERE NOT is_dir AND starts_with(parts, 'kube/'))
SELECT root, path,
       regexp_replace(regexp_replace(replace(text, '0.0.0.0', host || '.example.test'),
                                     'k3d-(default|training)', 'k3d-' || host, 'g'),
                      'certificate-authority-data: [^\\n]+', 'insecure-skip-tls-verify: true', 'g') AS text
FROM f
"""

CONFIG_SNAPSHOTS_SQL = f"""
SELECT root, '.saved_env.{SNAPSHOT_AS_OF.strftime("%Y-%m-%d_%H-%M-%S")}' AS name,
       array_to_string(list_sort(list_filter(string_split(decode(content), chr(10)), lambda x: x <> '')), chr(10)) || chr(10) AS text
FROM path_entries WHERE NOT is_dir AND parts = 'etc/environment'
"""

FILE_SCAN_SQL = """
SELECT root, root || '/' || parts AS path, size, modified, content FROM path_entries WHERE NOT is_dir
"""


def yaml_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Servers of every server-list file, with an error row per bad file."""
    return FS.yaml_scan(_entries(spark, tables))


def inventory_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Markdown inventory page of every server-list file."""
    return FS.inventory_tables(_entries(spark, tables))


def gps_audit(spark: SparkSession, tables: str) -> DataFrame:
    """GPS latitude status of every .jpg/.JPG photo."""
    return FS.gps_audit(_entries(spark, tables))


def text_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's lines cut into chunks of about 50 bytes."""
    from fleetops.operators.text import text_chunks as chunks

    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return chunks(docs, 50)
