"""Cluster event watch records: filter, flatten, keep the last arrival per id.

The watch type is never read, so a DELETED notice is applied like any other
update.  Creation time cannot order updates; the arrival number ``seq``
does, and the highest ``seq`` of an id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetops.session import checkpoint_root

# Declared shape of the watch record's JSON payload (never inferred).
EVENT_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("metadata", StructType([
        StructField("uid", StringType()),
        StructField("namespace", StringType()),
        StructField("creationTimestamp", StringType()),
        StructField("resourceVersion", StringType()),
    ])),
    StructField("involvedObject", StructType([
        StructField("kind", StringType()),
        StructField("name", StringType()),
    ])),
    StructField("reason", StringType()),
    StructField("type", StringType()),
    StructField("message", StringType()),
])

FLAT_FIELDS = ["id", "timestamp", "namespace", "kind", "name", "reason", "type", "message"]


def parse_event(obj: Column) -> Column:
    """The payload as a struct; text that is not a JSON object gives null."""
    return F.from_json(obj, EVENT_SCHEMA, {"mode": "PERMISSIVE"})


def _is_event(ev: Column) -> Column:
    return F.coalesce(ev.getField("kind") == "Event", F.lit(False))


def _namespace_ok(ev: Column, namespace: str) -> Column:
    if not namespace:
        return F.lit(True)
    return F.coalesce(ev.getField("metadata").getField("namespace") == namespace, F.lit(False))


def event_filter(watch: DataFrame, namespace: str = "") -> DataFrame:
    """Watch rows whose payload is an event, of one namespace (empty = all)."""
    ev = parse_event(F.col("object"))
    return watch.where(_is_event(ev) & _namespace_ok(ev, namespace))


def flat_columns(ev: Column) -> list[Column]:
    """The eight stored fields; missing strings become ''."""
    meta, inv = ev.getField("metadata"), ev.getField("involvedObject")
    created = F.try_to_timestamp(meta.getField("creationTimestamp"))

    def text(c: Column, name: str) -> Column:
        return F.coalesce(c, F.lit("")).alias(name)

    return [text(meta.getField("uid"), "id"),
            F.floor(F.unix_micros(created) / 1_000_000).cast("long").alias("timestamp"),
            text(meta.getField("namespace"), "namespace"),
            text(inv.getField("kind"), "kind"), text(inv.getField("name"), "name"),
            text(ev.getField("reason"), "reason"), text(ev.getField("type"), "type"),
            text(ev.getField("message"), "message")]


def event_flatten(watch: DataFrame, namespace: str = "") -> DataFrame:
    """``seq`` plus the eight flattened fields of every event record in scope."""
    parsed = watch.select("seq", parse_event(F.col("object")).alias("ev"))
    ev = F.col("ev")
    return (parsed.where(_is_event(ev) & _namespace_ok(ev, namespace))
            .select("seq", *flat_columns(ev)))


def latest_per_id(flat: DataFrame) -> DataFrame:
    """Last arrival of each non-empty id: the fields of its highest ``seq``.

    ``max`` over a struct led by ``seq`` aggregates partially on the map
    side, so an id with millions of updates costs one row per task before
    the shuffle.
    """
    fields = [c for c in FLAT_FIELDS if c != "id"]
    best = F.max(F.struct("seq", *fields)).alias("best")
    return (flat.where(F.col("id") != "").groupBy("id").agg(best)
            .select("id", "best.seq", *[F.col(f"best.{c}") for c in fields]))


def stream_latest(watch: DataFrame) -> DataFrame:
    """Latest flattened event per id over all namespaces."""
    return latest_per_id(event_flatten(watch))


def store_rows(watch: DataFrame, namespace: str = "") -> DataFrame:
    """Keyed store rows: one per id with the highest-seq fields and ``last_seq``."""
    latest = latest_per_id(event_flatten(watch, namespace))
    return latest.select(*FLAT_FIELDS, F.col("seq").alias("last_seq"))


def newest_rows(rows: DataFrame) -> DataFrame:
    """Of store rows that repeat an id, the one with the highest ``last_seq``."""
    fields = [c for c in FLAT_FIELDS if c != "id"]
    return (rows.groupBy("id").agg(F.max(F.struct("last_seq", *fields)).alias("best"))
            .select("id", *[F.col(f"best.{c}") for c in fields], "best.last_seq"))


def ingest_rejects(watch: DataFrame) -> DataFrame:
    """Records the store skips: ``not_event`` or ``no_id``, with seq and type."""
    ev = parse_event(F.col("object"))
    uid = ev.getField("metadata").getField("uid")
    reason = (F.when(~_is_event(ev), F.lit("not_event"))
              .when(uid.isNull() | (uid == ""), F.lit("no_id")))
    return (watch.select("seq", "type", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def event_reasons(watch: DataFrame, namespace: str = "") -> DataFrame:
    """Current events per namespace, involved kind and reason, with warnings counted.

    Built on the keyed state (each event id at its last arrival), so an
    event updated many times counts once, as the store holds it.
    """
    state = store_rows(watch, namespace)
    return (state.groupBy("namespace", "kind", "reason")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("type") == "Warning").alias("warnings"),
                 F.max("timestamp").alias("last_created")))


def event_history(watch: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Every version of every event, with the time during which it was current.

    Arrivals of an id in ``seq`` order that agree in all stored fields form one
    version; values that return later start a new one.  ``valid_to`` is when
    the next version arrived, null for the current one.

    Versions are found within blocks of ``block_size`` consecutive ``seq``
    values and joined where they touch across a border, so an event with a
    third of all arrivals is spread over tasks.  Only one row per event and
    block is put in order for the whole event.
    """
    ev, fields = F.col("ev"), [c for c in FLAT_FIELDS if c != "id"]
    arrivals = (watch.select("seq", "received_at", parse_event(F.col("object")).alias("ev")).where(_is_event(ev))
                .select("seq", "received_at", *flat_columns(ev)).where("id != ''")
                .select("id", F.floor(F.col("seq") / block_size).alias("block"), "seq", "received_at", F.struct(*fields).alias("state"))
                .repartition("id", "block").dropDuplicates(["id", "block", "seq"]))
    by_seq = Window.partitionBy("id", "block").orderBy("seq")
    starts = (F.row_number().over(by_seq) == 1) | ~F.lag("state").over(by_seq).eqNullSafe(F.col("state"))
    checkpoint_root(watch.sparkSession)
    # Read twice below, so stored once.
    runs = (arrivals.withColumn("starts", starts).withColumn("run", F.sum(F.col("starts").cast("long")).over(by_seq))
            .groupBy("id", "block", "run")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("arrivals"),
                 F.min_by("received_at", "seq").alias("since"), F.min_by("state", "seq").alias("state"))
            .checkpoint())
    by_block = Window.partitionBy("id").orderBy("block")
    blocks = (runs.groupBy("id", "block")
              .agg(F.max("run").alias("runs"), F.min_by("state", "run").alias("first"), F.max_by("state", "run").alias("last"),
                   F.min_by("since", "run").alias("since"))
              .withColumn("goes_on", F.lag("last").over(by_block).eqNullSafe(F.col("first")))
              .withColumn("new", F.col("runs") - F.col("goes_on").cast("long")))
    borders = blocks.select(
        "id", "block", (F.sum("new").over(by_block) - F.col("runs")).alias("before"),
        F.when(~F.lead("goes_on").over(by_block), F.lead("since").over(by_block)).alias("next_block"))
    after = F.lead("since").over(Window.partitionBy("id", "block").orderBy("run"))
    return (runs.withColumn("after", after).join(borders, ["id", "block"])
            .groupBy("id", (F.col("run") + F.col("before")).alias("version"))
            # Of a version's parts only the last one has an end.
            .agg(F.min("first_seq").alias("first_seq"), F.sum("arrivals").alias("arrivals"), F.min_by("since", "first_seq").alias("valid_from"),
                 F.max(F.coalesce("after", "next_block")).alias("valid_to"), F.min_by("state", "first_seq").alias("state"))
            .select("id", "version", "first_seq", "arrivals", "valid_from", "valid_to", *[F.col(f"state.{c}") for c in fields]))
