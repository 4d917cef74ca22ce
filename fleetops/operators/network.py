"""IPv4 subnets: parse, list hosts, and find the hosts recorded as answering.

Addresses are longs.  A subnet ``a.b.c.d/L`` has its host bits masked off;
its hosts are the addresses strictly between the network and broadcast
addresses, so /31 and /32 have none.  Anything that is not a dotted IPv4
address with a prefix of 0..32 (IPv6 included) is an error row.

Finding answering hosts never lists a subnet's hosts: each observed address
is masked once per prefix length in use (at most 33), and the masked
address meets the subnets in an equi-join on ``(prefix_len, network)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
CIDR = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/(3[0-2]|[12][0-9]|[0-9])\z"


def ipv4_number(text: Column) -> Column:
    """Dotted IPv4 text as a long, or null when it is not one."""
    parts = F.split(text, r"\.")
    n = F.lit(0).cast("long")
    for i in range(4):
        n = F.shiftleft(n, 8) + parts.getItem(i).cast("long")
    return F.when(text.rlike(IPV4), n)


def ipv4_text(n: Column) -> Column:
    """A long address as dotted text."""
    return F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def block_size(prefix_len: Column) -> Column:
    """Addresses in a subnet of this prefix length: 2 ** (32 - prefix_len), exactly."""
    return F.pow(F.lit(2), 32 - prefix_len).cast("long")


def mask(prefix_len: Column) -> Column:
    """Network mask of a prefix length as a long (0 for /0)."""
    return F.lit(1 << 32).cast("long") - block_size(prefix_len)


def parse_subnets(subnets: DataFrame, cidr: str = "cidr") -> DataFrame:
    """Add ``prefix_len``, ``network`` (masked), ``first_host``, ``last_host``, ``hosts``, ``error``."""
    c = F.col(cidr)
    ok = F.coalesce(c.rlike(CIDR), F.lit(False))
    length = F.when(ok, F.substring_index(c, "/", -1).cast("int"))
    addr = ipv4_number(F.substring_index(c, "/", 1))
    network = F.when(ok, F.col("_a").bitwiseAND(mask(F.col("prefix_len"))))
    size = block_size(F.col("prefix_len"))
    has_hosts = F.col("prefix_len") <= 30
    return (subnets.withColumn("prefix_len", length).withColumn("_a", addr)
            .withColumn("network", network)
            .withColumn("first_host", F.when(has_hosts, F.col("network") + 1))
            .withColumn("last_host", F.when(has_hosts, F.col("network") + size - 2))
            .withColumn("hosts", F.when(ok, F.when(has_hosts, size - 2).otherwise(F.lit(0))))
            .withColumn("error", F.when(~ok, F.lit("not an IPv4 subnet a.b.c.d/0-32")))
            .drop("_a"))


def subnet_hosts(subnets: DataFrame, observations: DataFrame, cidr: str = "cidr",
                 address: str = "address") -> DataFrame:
    """Observed addresses strictly inside each subnet, one row per (subnet, host).

    ``observations`` lists addresses recorded as answering (repeats and
    non-IPv4 text are ignored).  Output: cidr, network, prefix_len, host
    and host_number.
    """
    parsed = (parse_subnets(subnets.select(cidr).distinct(), cidr)
              .where(F.col("error").isNull() & (F.col("prefix_len") <= 30)))
    # At most 29 distinct lengths (0..30) exist, so this list is bounded.
    lengths = sorted(r[0] for r in parsed.select("prefix_len").distinct().collect())
    seen = (observations.select(ipv4_number(F.col(address)).alias("h")).where(F.col("h").isNotNull())
            .distinct())
    if not lengths:
        lengths = [32]
    masked = seen.select("h", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("prefix_len"))
    masked = masked.withColumn("network", F.col("h").bitwiseAND(mask(F.col("prefix_len"))))
    inside = masked.join(parsed.select(cidr, "prefix_len", "network", "first_host", "last_host"),
                         ["prefix_len", "network"], "inner")
    inside = inside.where(F.col("h").between(F.col("first_host"), F.col("last_host")))
    return inside.select(cidr, ipv4_text(F.col("network")).alias("network"), "prefix_len",
                         ipv4_text(F.col("h")).alias("host"), F.col("h").alias("host_number"))


def subnet_summary(subnets: DataFrame, answering: DataFrame, cidr: str = "cidr") -> DataFrame:
    """Per distinct subnet text: hosts inside, hosts answering, or the parse error."""
    parsed = parse_subnets(subnets.select(cidr).distinct(), cidr)
    counts = answering.groupBy(cidr).agg(F.count(F.lit(1)).alias("answering"))
    return (parsed.join(counts, cidr, "left")
            .select(cidr, F.when(F.col("error").isNull(), ipv4_text(F.col("network")))
                    .alias("network"), "prefix_len", "hosts",
                    F.when(F.col("error").isNull(), F.coalesce("answering", F.lit(0)))
                    .cast("long").alias("answering"), "error"))
