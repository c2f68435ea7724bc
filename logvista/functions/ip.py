"""IPv4 address expressions: text to number, CIDR bounds, big-endian bytes.

Addresses are compared as longs in 0 .. 2**32 - 1; that order equals the
unsigned order of their four big-endian bytes. Each expression reads its
input once (a single fold over the octets), which keeps generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOTTED = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"
_CIDR = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]+\z"


def _fold_octets(text: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d of dotted text; NULL if an octet is above 255."""
    octets = F.transform(F.split(text, r"\."), lambda x: x.try_cast("bigint"))
    start = F.struct(F.lit(0).cast("bigint").alias("v"), F.lit(True).alias("ok"))
    return F.aggregate(
        octets, start,
        lambda acc, x: F.struct((acc["v"] * 256 + F.coalesce(x, F.lit(0))).alias("v"),
                                (acc["ok"] & x.isNotNull() & (x <= 255)).alias("ok")),
        lambda acc: F.when(acc["ok"], acc["v"]))


def ipv4_to_long(text: Column | str) -> Column:
    """Numeric value of an address written as exactly four decimal octets 0..255.

    Anything else (IPv6, a port, empty text, '300.1.1.1') gives NULL, never an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_DOTTED), _fold_octets(text)).cast("bigint")


def client_ip(remote_addr: Column | str) -> Column:
    """The text of ``remote_addr`` up to its first ':' (all of it when there is none)."""
    remote_addr = F.col(remote_addr) if isinstance(remote_addr, str) else remote_addr
    return F.substring_index(remote_addr, ":", 1)


def with_cidr_bounds(df: DataFrame, network: str = "network") -> DataFrame:
    """Add ``prefix_len``, ``network_start`` and ``network_end`` for ``a.b.c.d/p`` text.

    The start clears the low 32 - p bits of the address, the end sets them;
    all three are NULL unless the text parses with four octets 0..255 and p
    in 0..32. Computed in steps so each value is evaluated once.
    """
    net = F.col(network)
    staged = df.withColumn("_cidr_addr", F.when(net.rlike(_CIDR), _fold_octets(F.substring_index(net, "/", 1))))
    plen = F.substring_index(net, "/", -1).try_cast("int")
    staged = staged.withColumn(
        "prefix_len", F.when(F.col("_cidr_addr").isNotNull() & (plen <= 32), plen))
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - F.col("prefix_len"))
    staged = staged.withColumn("_cidr_size", size)
    start = F.col("_cidr_addr") - F.pmod(F.col("_cidr_addr"), F.col("_cidr_size"))
    staged = staged.withColumn("network_start", F.when(F.col("prefix_len").isNotNull(), start))
    staged = staged.withColumn("network_end", F.col("network_start") + F.col("_cidr_size") - 1)
    return staged.drop("_cidr_addr", "_cidr_size")


def long_to_ipv4_bytes(value: Column | str) -> Column:
    """The four big-endian bytes of an address value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.lpad(F.hex(value), 8, "0"))


def ipv4_bytes_to_long(value: Column | str) -> Column:
    """Address value of a 4-byte big-endian binary; NULL for any other length."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.length(value) == 4, F.conv(F.hex(value), 16, 10).cast("bigint"))
