"""Near-duplicate documents: SuperMinHash bands propose pairs, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.llm.components import connected
from fleetops.llm.shingles import shingle_set, signatures, slices
from fleetops.llm.words import small_parts
from fleetops.session import scratch, work_path
from fleetops.sinks.tables import write_table

PERCENT = 75      # shared shingles of two linked documents, of all their shingles
COMPONENTS = 379  # ranks in a signature; a prime
BANDS, BAND_RANKS = 32, 4
# A pair at 75 % shares a band with probability 1 - (1 - 0.75^4)^32 = 0.999995.
BLOCK = 256       # members of one bucket that are compared at a time ...
BLOCK_SHINGLES = 400_000  # ... or fewer, whose sets are about this large
LIKELY = 0.64     # equal ranks; a pair at 75 % has fewer with a probability below that of sharing no band

_ORDER = np.random.default_rng(1).permutation(COMPONENTS)[:BANDS * BAND_RANKS]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, band keys and 16 bits of every rank, for each text."""
    for batch in small_parts(batches):
        sets = [shingle_set(t.as_py()) for t in batch.column(1)]
        ranks = np.concatenate([np.zeros((0, COMPONENTS), np.uint64), *[signatures(sets[s], COMPONENTS) for s in slices(sets)]])
        bands = ranks[:, _ORDER].reshape(-1, BANDS, BAND_RANKS)
        keys = [[xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - (1 << 63) for i, b in enumerate(row)] if len(s) else []
                for row, s in zip(bands, sets)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64())),
             pa.array([r.tobytes() for r in (ranks & np.uint64(0xFFFF)).astype(np.uint16)], pa.binary())],
            ["id", "size", "digest", "keys", "ranks"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_parts(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([shingle_set(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())], ["id", "set"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share enough of all their shingles."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets share enough."""
    for batch in batches:
        keep = [similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair))
                for pair in zip(batch.column("set_a"), batch.column("set_b"))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are links, by the shingle sets ``(id, set)`` of their whole texts."""
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))
    return write_table(joined.select("a", "b", "set_a", "set_b").mapInArrow(_linked, "a long, b long"),
                       work_path(pairs.sparkSession, "links"))


class _Side:
    """One block of a bucket's members, as arrays."""

    def __init__(self, members: list[dict]) -> None:
        self.nodes, self.component, self.size = (np.array([m[c] for m in members]) for c in ("node", "component", "size"))
        self.ranks = np.frombuffer(b"".join(m["ranks"] for m in members), np.uint16).reshape(-1, COMPONENTS)
        self.sets = [np.frombuffer(m["set"], np.uint64) for m in members]


def _joining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks that join components not joined there yet.

    Likely pairs, by their ranks, are decided on their full sets.  A pair is
    looked at only in the first band that it shares.
    """
    for batch in batches:
        links = []
        for row in range(len(batch)):
            band, same, left, right = (batch.column(c)[row].as_py() for c in ("band", "same", "left", "right"))
            a, b = _Side(left), _Side(right)
            for i, node in enumerate(a.nodes):
                equal = b.ranks == a.ranks[i]
                able = ((b.component != a.component[i]) & (equal.mean(axis=1) >= LIKELY)
                        & (100 * np.minimum(b.size, a.size[i]) >= PERCENT * np.maximum(b.size, a.size[i])))
                if same:
                    able &= b.nodes > node
                at = np.flatnonzero(able)
                first = equal[at][:, _ORDER].reshape(-1, BANDS, BAND_RANKS).all(axis=2).argmax(axis=1)
                for j in at[first == band]:
                    old, new = b.component[j], a.component[i]
                    if old != new and similar(a.sets[i], b.sets[j]):
                        links.append((node, b.nodes[j]))
                        for side in (a, b):
                            side.component[side.component == old] = new
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def remaining_links(shared: DataFrame, ranks: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Links between members of a bucket that are in different components so far.

    Each such bucket has a main component, that of its centre.  Members are
    spread over blocks of bounded size, apart for the main component and the
    rest, and every block of the rest is compared with all blocks.  A task
    holds two blocks at a time, whatever the bucket's size.
    """
    spark = shared.sparkSession
    placed = (shared.where("n > 2").join(components.withColumnRenamed("id", "node"), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    parts = placed.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.max(F.col("node") == F.col("centre")).alias("main"))

    def blocks_of(part: Column) -> Column:
        return F.ceil(F.greatest(F.sum(F.when(part, F.col("n"))) / BLOCK, F.sum(F.when(part, F.col("size"))) / BLOCK_SHINGLES))

    # Stored, so that the join below can split the key of a very large bucket.
    mixed = write_table(parts.groupBy("key").agg(
        F.max(F.when(F.col("main"), F.col("component"))).alias("main"), blocks_of(F.col("main")).alias("main_blocks"),
        blocks_of(~F.col("main")).alias("other_blocks")).where("other_blocks > 0"), work_path(spark, "mixed"))
    member = F.struct("node", "component", "size", "ranks", "set")
    blocks = (placed.join(mixed, "key").join(ranks, "node").join(sets.withColumnRenamed("id", "node"), "node")
              .withColumn("main", F.col("component") == F.col("main"))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.when(F.col("main"), F.col("main_blocks")).otherwise(F.col("other_blocks"))))
              .groupBy("band", "key", "main", "block").agg(F.collect_list(member).alias("members")))
    blocks = write_table(blocks, work_path(spark, "blocks"))
    left = blocks.where("not main").select("band", "key", "block", F.col("members").alias("left"))
    right = blocks.select("band", "key", "main", F.col("block").alias("to"), F.col("members").alias("right"))
    pairs = left.join(right, ["band", "key"]).where("main or block <= to").select(
        "band", (~F.col("main") & (F.col("block") == F.col("to"))).alias("same"), "left", "right")
    return write_table(pairs.mapInArrow(_joining, "a long, b long"), work_path(spark, "links"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked when their sets of five-word shingles share 75 %
    or more of all their shingles.  ``component_id`` is the smallest id that
    links lead to, and the document of that id is kept.

    Documents with equal sets count as one from the start.  Within a bucket of
    a band, every member is first compared with one member drawn at random;
    that joins nearly all of a large group without listing its pairs.  Pairs
    that are then still in different components are compared by their ranks
    in blocks, and likely ones on their sets, until one link joins the two.
    Either step passes over a link with a probability of a few in a million at most.

    Ids must be whole numbers.  Null texts and texts without words have no
    shingles and no links; a row without an id has none either and is kept.
    Rows that repeat an id share its component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    result = work_path(spark, "near-duplicates")
    with scratch(spark):
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        return write_table(_grouped(texts).select(
            F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept")), result)


def _grouped(texts: DataFrame) -> DataFrame:
    """``size`` and ``component_id`` of the rows ``(id, text)``."""
    spark = texts.sparkSession
    kind = "id long, size long, digest binary, keys array<long>, ranks binary"
    sketches = write_table(texts.mapInArrow(_sketch, kind), work_path(spark, "sketches"))
    usable = sketches.where("id is not null and size > 0")
    equal = write_table(usable.groupBy("digest").agg(F.min("id").alias("node")), work_path(spark, "equal-sets"))
    firsts = usable.withColumnRenamed("id", "node").join(equal, ["digest", "node"])
    nodes = write_table(firsts.select("node", "size", "keys").dropDuplicates(["node"]), work_path(spark, "nodes"))
    members = nodes.select("node", "size", F.posexplode("keys").alias("band", "key"))
    centres = (members.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("centre"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = write_table(members.join(centres, "key"), work_path(spark, "buckets"))
    sets = write_table(texts.join(shared.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
                       .mapInArrow(_sets, "id long, set binary"), work_path(spark, "sets"))
    stars = (shared.where("node <> centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    groups = connected(confirmed(stars, sets))
    rest = remaining_links(shared, usable.select(F.col("id").alias("node"), "ranks"), sets, groups)
    if not rest.isEmpty():
        groups = connected(groups.unionByName(rest.toDF("id", "component")))
    groups = groups.withColumnRenamed("id", "node")
    return (sketches.select("id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
            .join(equal, "digest", "left").join(groups, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node", "id")))
