"""Repository jobs: rolling shared files out from a template repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.operators import changes as C
from fleetops.session import work_path
from fleetops.sinks.tables import write_table
from fleetops.sources.tables import read_table

SHARED_FOLDERS = ["inventory", "site"]
COMMIT_MESSAGE = "Update shared files"


def template_rollout(spark: SparkSession, tables: str) -> DataFrame:
    """Merge requests that bring every repository in line with the first one.

    The report and the update actions are stored as tables of a new run
    folder; nothing is sent to a repository.
    """
    entries = read_table(spark, tables, "path_entries")
    template = entries.agg(F.min("root")).first()[0] or ""
    run = work_path(spark, "template-rollout")
    report = write_table(C.template_rollout(entries, template, SHARED_FOLDERS, COMMIT_MESSAGE), f"{run}/report")
    write_table(C.rollout_actions(report, C.shared_files(entries, template, SHARED_FOLDERS)), f"{run}/actions")
    return report


TEMPLATE_ROLLOUT_SQL = f"""
WITH f AS (SELECT DISTINCT root, parts, content FROM path_entries WHERE NOT is_dir AND content IS NOT NULL),
s AS (SELECT parts, content FROM f WHERE root = (SELECT min(root) FROM path_entries)
        AND (starts_with(parts, 'inventory/') OR starts_with(parts, 'site/'))),
r AS (SELECT DISTINCT root FROM path_entries WHERE root <> (SELECT min(root) FROM path_entries)),
x AS (SELECT r.root, s.parts, CASE WHEN s.parts IS NULL THEN 'none' WHEN f.content IS NULL THEN 'missing'
                                   WHEN f.content = s.content THEN 'equal' ELSE 'update' END AS state
      FROM r LEFT JOIN s ON true LEFT JOIN f ON f.root = r.root AND f.parts = s.parts)
SELECT root, CASE WHEN count(*) FILTER (WHERE state = 'update') > 0 THEN '{COMMIT_MESSAGE}' END AS title,
       coalesce(list(parts ORDER BY parts) FILTER (WHERE state = 'update'), []) AS updates,
       coalesce(list(parts ORDER BY parts) FILTER (WHERE state = 'missing'), []) AS missing,
       count(*) FILTER (WHERE state = 'equal') AS unchanged
FROM x GROUP BY root
"""
