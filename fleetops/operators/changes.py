"""Repository file changes: expand update requests and skip files whose content is unchanged.

A request names files and their contents as two comma-separated lists
paired by position; lists of unequal length make one error row for the
request instead of failing the batch.  Desired contents are compared with
the repository's current contents (base64, as a files API returns them),
so only real changes become updates and a missing file is an error, never
an insert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FILE_KEYS = ["project_id", "branch", "path"]


def commit_actions(requests: DataFrame, files: str = "files",
                   contents: str = "contents") -> DataFrame:
    """One ``update`` action per (request, file), or one error row per mismatched request.

    ``requests`` has ``request_id`` plus the two lists.  Both are split on
    every ',' (empty items kept, so ``a,`` names two files), paired by
    position from 0.  Output: request_id, pos, action, file_path, content,
    error.
    """
    fl = F.split(F.coalesce(F.col(files), F.lit("")), ",", -1)
    cl = F.split(F.coalesce(F.col(contents), F.lit("")), ",", -1)
    sized = requests.select("request_id", fl.alias("_f"), cl.alias("_c"))
    same = F.size("_f") == F.size("_c")
    good = (sized.where(same)
            .select("request_id", F.posexplode(F.arrays_zip("_f", "_c")).alias("pos", "z"))
            .select("request_id", F.col("pos").cast("int").alias("pos"),
                    F.lit("update").alias("action"), F.col("z._f").alias("file_path"),
                    F.col("z._c").alias("content"), F.lit(None).cast("string").alias("error")))
    bad = (sized.where(~same)
           .select("request_id", F.lit(None).cast("int").alias("pos"),
                   F.lit(None).cast("string").alias("action"),
                   F.lit(None).cast("string").alias("file_path"),
                   F.lit(None).cast("string").alias("content"),
                   F.format_string("%d files but %d contents", F.size("_f"), F.size("_c"))
                   .alias("error")))
    return good.unionByName(bad)


def changed_files(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Status per desired file: ``unchanged``, ``update`` or ``error``.

    ``desired`` has project_id, branch, path, content (text); ``current``
    has project_id, branch, path, content_b64 (standard base64, line breaks
    allowed).  Both sides are reduced to a digest of their bytes before they
    are joined on the file, so no contents are shuffled.  error says why: the
    file is missing, or its current content is not valid base64.
    """
    raw = F.try_to_binary(F.regexp_replace("content_b64", r"[\r\n]", ""), F.lit("base64"))
    cur = current.select(*FILE_KEYS, F.sha2(raw, 256).alias("_now"), F.lit(True).alias("_present"))
    want = desired.select(*FILE_KEYS, F.sha2(F.encode("content", "UTF-8"), 256).alias("_want"))
    error = (F.when(F.col("_present").isNull(), F.lit("file does not exist"))
             .when(F.col("_now").isNull(), F.lit("current content is not base64")))
    status = (F.when(error.isNotNull(), F.lit("error"))
              .when(F.col("_now") == F.col("_want"), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return want.join(cur, FILE_KEYS, "left").select(*FILE_KEYS, status.alias("status"), error.alias("error"))


def user_ids(users: DataFrame) -> DataFrame:
    """One id per user name: the first listed (lowest ``pos``), as a name search returns it."""
    return users.groupBy("username").agg(F.min_by("user_id", "pos").alias("user_id"))


def resolve_reviewers(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Assignee and reviewer ids of merge requests, with unknown names reported.

    ``requests`` has request_id, assignee, reviewer, title and
    commit_message; ``users`` has username, user_id and pos.  An empty or
    null name is not looked up (its id stays null); a name with no user is
    an error for that request, never for the batch.  An empty title falls
    back to the commit message.  The name lookup is aggregated per name
    first (partial aggregation), so it is one small row per user, joined
    twice; it is broadcast only after a size check.
    """
    ids = user_ids(users)
    a = ids.select(F.col("username").alias("assignee"), F.col("user_id").alias("assignee_id"))
    r = ids.select(F.col("username").alias("reviewer"), F.col("user_id").alias("reviewer_id"))
    joined = requests.join(a, "assignee", "left").join(r, "reviewer", "left")

    def unknown(name: str, idc: str):
        return F.when(F.coalesce(F.col(name), F.lit("")) != "",
                      F.when(F.col(idc).isNull(), F.concat(F.lit(f"unknown {name}: "),
                                                           F.col(name))))

    error = F.concat_ws("; ", unknown("assignee", "assignee_id"), unknown("reviewer", "reviewer_id"))
    return joined.select("request_id", "assignee", "assignee_id", "reviewer", "reviewer_id",
                         F.coalesce(F.nullif(F.col("title"), F.lit("")), F.col("commit_message"))
                         .alias("title"),
                         F.nullif(error, F.lit("")).alias("error"))


def shared_files(entries: DataFrame, template: str, folders: Sequence[str]) -> DataFrame:
    """Path and content of the template repository's files below ``folders``."""
    return _held_files(entries, folders).where(F.col("root") == template).select("parts", "content")


def _held_files(entries: DataFrame, folders: Sequence[str]) -> DataFrame:
    below = F.lit(False)
    for folder in folders:
        below = below | F.col("parts").startswith(f"{folder}/")
    return entries.where(~F.col("is_dir") & F.col("content").isNotNull() & below)


def template_rollout(entries: DataFrame, template: str, folders: Sequence[str], commit_message: str,
                     title: str = "") -> DataFrame:
    """One row per other repository: shared files to update, those it lacks, and how many are equal.

    Every root of ``entries`` is a repository.  ``title`` names its merge
    request (the commit message if no title is given) and is null if nothing
    differs.  Files are compared by digest, so no contents are shuffled, and
    each row's lists hold at most the template's own paths.
    """
    others = entries.where(F.col("root") != template)
    wanted = shared_files(entries, template, folders).select("parts", F.sha2("content", 256).alias("want"))
    held = _held_files(others, folders).select("root", "parts", F.sha2("content", 256).alias("now"))
    same = F.col("now") == F.col("want")
    found = (held.join(wanted, "parts").groupBy("root")
             .agg(F.sort_array(F.collect_set(F.when(~same, F.col("parts")))).alias("updates"),
                  F.collect_set(F.when(same, F.col("parts"))).alias("equal")))
    none = F.array().cast("array<string>")
    updates, equal = F.coalesce("updates", none), F.coalesce("equal", none)
    paths = wanted.select(F.sort_array(F.collect_set("parts"))).scalar()
    return (others.select("root").distinct().join(found, "root", "left")
            .select("root", F.when(F.size(updates) > 0, F.lit(title or commit_message)).alias("title"), updates.alias("updates"),
                    F.array_except(paths, F.concat(updates, equal)).alias("missing"), F.size(equal).cast("long").alias("unchanged")))


def rollout_actions(rollout: DataFrame, shared: DataFrame) -> DataFrame:
    """The update actions of a rollout: repository, path and new content."""
    return (rollout.select(F.col("root").alias("repository"), F.explode("updates").alias("parts")).join(shared, "parts")
            .select("repository", F.col("parts").alias("path"), "content"))
