"""Fleet connectivity checks: classification, log entries and restart counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.functions.times import utc_date, utc_format


def check_entries(probes: DataFrame) -> DataFrame:
    """One log entry per probe: OK only for status 200, every failure flags a restart."""
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    status = F.when(ok, F.lit("OK")).otherwise(F.lit("ERR"))
    message = (F.when(ok, F.lit("Network reachable (status: 200)"))
               .when(F.col("status_code").isNotNull(),
                     F.concat(F.lit("Network test failed with status code: "),
                              F.col("status_code").cast("string")))
               .otherwise(F.concat(F.lit("Network test failed: "),
                                   F.coalesce("error", F.lit("")))))
    return probes.select("host", "ts",
                         utc_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                         F.lit("network_check").alias("event"), status.alias("status"),
                         message.alias("message"), (~ok).alias("needs_restart"),
                         "interface")


def probe_health(probes: DataFrame) -> DataFrame:
    """Classified probes with their log entry and restart flag."""
    return check_entries(probes).drop("interface")


def log_entries(probes: DataFrame) -> DataFrame:
    """Entries as written to the log; empty message and interface become null."""
    e = check_entries(probes)
    return e.select("host", "date", "event", "status",
                    F.nullif(F.col("message"), F.lit("")).alias("message"),
                    F.nullif(F.col("interface"), F.lit("")).alias("interface"))


def interface_restarts(probes: DataFrame) -> DataFrame:
    """Checks, failures and (undebounced) restarts per host and UTC day."""
    failed = ~F.coalesce(F.col("status_code") == 200, F.lit(False))
    return (probes.groupBy("host", utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("checks"), F.count_if(failed).alias("failures"),
                 F.count_if(failed).alias("restarts")))


def alert_lines(probes: DataFrame) -> DataFrame:
    """Outbox lines '[host] line' from each probe error, empty lines dropped.

    Each error is split at '\\n', a trailing '\\r' is removed from each line,
    empty lines are dropped, and the remaining lines are numbered from 1
    within their error.
    """
    lines = F.filter(F.transform(F.split(F.col("error"), "\n", -1),
                                 lambda line: F.regexp_replace(line, "\r\\z", "")),
                     lambda line: line != "")
    return (probes.where(F.col("error").isNotNull())
            .select("host", "ts", F.posexplode_outer(lines).alias("i", "line"))
            .where(F.col("line").isNotNull())
            .select("host", "ts", (F.col("i") + 1).cast("int").alias("line_no"),
                    F.concat(F.lit("["), F.col("host"), F.lit("] "), F.col("line")).alias("text")))


def probe_flapping(probes: DataFrame, min_changes: int = 0) -> DataFrame:
    """Per host and UTC day: checks, status changes between OK and ERR, and failures.

    Checks are taken in time order (status breaks ties, so repeated rows are
    adjacent and never count as a change).  The window is per (host, day),
    so one partition holds at most one day of one host's checks however
    skewed the hosts are.  Only rows with at least ``min_changes`` changes
    are kept.
    """
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    rows = probes.select("host", "ts", utc_date(F.col("ts")).alias("day"),
                         F.when(ok, F.lit("OK")).otherwise(F.lit("ERR")).alias("status"))
    w = Window.partitionBy("host", "day").orderBy("ts", "status")
    changed = F.coalesce(F.lag("status").over(w) != F.col("status"), F.lit(False))
    per_day = (rows.withColumn("changed", changed).groupBy("host", "day")
               .agg(F.count(F.lit(1)).alias("checks"),
                    F.count_if(F.col("changed")).alias("changes"),
                    F.count_if(F.col("status") == "ERR").alias("failures")))
    return per_day.where(F.col("changes") >= min_changes)


def _moments(probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each host's checks of one instant as one moment, and what lies around each day.

    Moments are put in order within a host's day only.  The second table has
    one row per host and day with checks: whether the day before it ended in a
    failure, and when the host's next moment after the day is.  So a busy host
    is spread over tasks however many checks it has.
    """
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    moments = (probes.groupBy("host", "ts").agg(F.max(~ok).alias("failed"))
               .withColumn("day", utc_date(F.col("ts"))))
    by_day = Window.partitionBy("host").orderBy("day")
    days = moments.groupBy("host", "day").agg(F.min("ts").alias("first"), F.max_by("failed", "ts").alias("ends_failed"))
    return moments, days.select("host", "day", F.coalesce(F.lag("ends_failed").over(by_day), F.lit(False)).alias("was_failed"),
                                F.lead("first").over(by_day).alias("next_day"))


def probe_outages(probes: DataFrame) -> DataFrame:
    """One row per outage: a longest run of failed moments of a host without a success between them.

    ``ended`` is the host's next moment after the run, null while it is still
    down, and ``seconds`` the whole seconds from ``started`` to it.  Runs are
    found within each day and joined where they touch across midnight.
    """
    moments, days = _moments(probes)
    by_time = Window.partitionBy("host", "day").orderBy("ts")
    changed = F.coalesce(F.lag("failed").over(by_time) != F.col("failed"), F.lit(True))
    runs = (moments.withColumn("changed", changed).withColumn("run", F.sum(F.col("changed").cast("int")).over(by_time))
            .groupBy("host", "day", "run").agg(F.first("failed").alias("failed"), F.min("ts").alias("first"),
                                               F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")))
    after = F.lead("first").over(Window.partitionBy("host", "day").orderBy("run"))
    failed = (runs.withColumn("after", after).where("failed").join(days, ["host", "day"])
              .withColumn("goes_on", (F.col("run") == 1) & F.col("was_failed"))
              .withColumn("ended", F.coalesce("after", "next_day"))
              .withColumn("at_border", (F.col("run") == 1) | F.col("after").isNull()))
    # Only a day's first and last run can touch another day's: two rows per host and day at most.
    chain = Window.partitionBy("host").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    started = F.last(F.when(~F.col("goes_on"), F.col("first")), ignorenulls=True).over(chain)
    joined = (failed.where("at_border").withColumn("started", started)
              .unionByName(failed.where("not at_border").withColumn("started", F.col("first"))))
    outages = joined.groupBy("host", "started").agg(
        F.max("last").alias("last_failed"), F.max_by(F.struct("ended"), "first").getField("ended").alias("ended"),
        F.sum("n").alias("failures"))
    seconds = F.floor((F.unix_micros("ended") - F.unix_micros("started")) / 1_000_000).cast("long")
    return outages.select("host", "started", "last_failed", "ended", "failures", seconds.alias("seconds"))


def availability(probes: DataFrame) -> DataFrame:
    """Per host and UTC month: time observed, time down, share of time up, and outages that began.

    From each moment to the host's next one the host is down if the earlier
    moment failed.  These spans are cut at month borders and added up exactly.
    """
    moments, days = _moments(probes)
    after = F.lead("ts").over(Window.partitionBy("host", "day").orderBy("ts"))
    spans = (moments.withColumn("after", after).join(days, ["host", "day"])
             .select("host", "failed", F.unix_micros("ts").alias("a"), F.unix_micros(F.coalesce("after", "next_day")).alias("b"))
             .where("b is not null"))

    def month(micros: Column) -> Column:
        return F.trunc(F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")), "month")

    def micros(day: Column) -> Column:
        return F.unix_date(day) * F.lit(86_400_000_000)

    cut = (spans.withColumn("month", F.explode(F.sequence(month(F.col("a")), month(F.col("b")), F.expr("interval 1 month"))))
           .withColumn("length", F.least("b", micros(F.add_months("month", 1))) - F.greatest("a", micros(F.col("month"))))
           .where("length > 0"))
    down = F.coalesce(F.sum(F.when(F.col("failed"), F.col("length"))), F.lit(0))
    months = cut.groupBy("host", "month").agg(F.sum("length").alias("observed"), down.alias("down"))
    begun = (probe_outages(probes).groupBy("host", month(F.unix_micros("started")).alias("month"))
             .agg(F.count(F.lit(1)).alias("outages")))
    return months.join(begun, ["host", "month"], "left").select(
        "host", "month", F.expr("observed div 1000000").alias("observed_seconds"), F.expr("down div 1000000").alias("down_seconds"),
        ((F.col("observed") - F.col("down")) / F.col("observed")).alias("availability"), F.coalesce("outages", F.lit(0)).cast("long").alias("outages"))
