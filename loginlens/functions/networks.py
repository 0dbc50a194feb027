"""IP networks as text prefixes of their addresses' bits, so that finding the network
of an address is a plain equality of strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.ip import add_canonical_ip, is_ipv4


def _bits(numbers: Column, base: int, width: int) -> Column:
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.conv(n, base, 2), width, "0")), "")


def address_bits(address: Column) -> Column:
    """The 32 or 128 bits of a canonical address without zone, as text."""
    ipv4 = lambda text: _bits(F.split(text, r"\."), 10, 8)
    groups = lambda text: F.filter(F.split(F.coalesce(text, F.lit("")), ":"), lambda g: g != "")
    halves = F.split(address, "::")
    before, after = groups(F.get(halves, F.lit(0))), groups(F.get(halves, F.lit(1)))
    zeros = F.repeat(F.lit("0"), (F.lit(8) - F.size(before) - F.size(after)) * 16)
    mapped = F.concat(F.lit("0" * 80 + "1" * 16), ipv4(F.substring_index(address, ":", -1)))
    ipv6 = F.when(address.contains("."), mapped).otherwise(F.concat(_bits(before, 16, 16), zeros, _bits(after, 16, 16)))
    return F.when(is_ipv4(address), ipv4(address)).when(address.isNotNull(), ipv6)


def _address_text(bits: Column) -> Column:
    """An address in plain, uncompressed spelling."""
    part = lambda count, width, base: F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.lower(F.conv(F.substr(bits, i * width + 1, F.lit(width)), 2, base))
    )
    return F.when(F.length(bits) == 32, F.array_join(part(4, 8, 10), ".")).otherwise(F.array_join(part(8, 16, 16), ":"))


def add_network(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``width`` (bits of an address), ``length`` and ``prefix`` of the network that a
    text names: an address, ``/`` and a prefix length, or one address alone. Bits
    beyond the prefix don't count. All are null where the text names no network."""
    text = F.col(text_col)
    well_formed = text.rlike(r"^[^/%]+(?:/[0-9]+)?\z")
    digits = F.regexp_replace(F.when(text.contains("/"), F.substring_index(text, "/", -1)), "^0+(?=[0-9])", "")
    x = df.withColumn("_address", F.when(well_formed, F.substring_index(text, "/", 1)))
    x = add_canonical_ip(x, "_address", "_canonical")
    x = x.withColumns({"_bits": address_bits(F.col("_canonical")), "_digits": digits})
    width = F.length("_bits")
    length = F.when(text.contains("/"), F.when(F.length("_digits") <= 3, F.col("_digits").try_cast("int"))).otherwise(width)
    x = x.withColumn("length", F.when(length <= width, length)).withColumn("width", F.when(F.col("length").isNotNull(), width))
    return x.withColumn("prefix", F.substr("_bits", F.lit(1), "length")).drop("_address", "_canonical", "_bits", "_digits")


def add_network_text(df: DataFrame, out: str) -> DataFrame:
    """Add the canonical spelling of the network in ``width, length, prefix``."""
    x = df.withColumn("_first", _address_text(F.rpad("prefix", F.col("width"), F.lit("0"))))
    x = add_canonical_ip(x, "_first", "_canonical")
    return x.withColumn(out, F.concat_ws("/", "_canonical", F.col("length").cast("string"))).drop("_first", "_canonical")


def with_smallest_network(addresses: DataFrame, networks: DataFrame, address_col: str) -> DataFrame:
    """Each row of ``addresses`` with the columns of the smallest network that holds its
    address (zone ignored), null where none does.

    ``addresses`` has one row an address, ``networks`` one row for each ``width, length,
    prefix``. Every address is looked up once for each prefix length in use, of which
    there are at most 33 and 129.
    """
    plain = add_canonical_ip(addresses.select(address_col, F.substring_index(address_col, "%", 1).alias("_plain")), "_plain", "_known")
    bits = plain.filter("_known is not null").select(F.col(address_col).alias("_of"), address_bits(F.col("_known")).alias("_bits"))
    lengths = networks.groupBy("width").agg(F.collect_set("length").alias("_lengths"))  # two rows
    asked = bits.join(F.broadcast(lengths), F.length("_bits") == F.col("width")).select("_of", "width", "_bits", F.explode("_lengths").alias("length"))
    asked = asked.withColumn("prefix", F.substr("_bits", F.lit(1), "length")).drop("_bits")
    others = [c for c in networks.columns if c not in ("width", "length", "prefix")]
    found = asked.join(networks, ["width", "length", "prefix"]).groupBy("_of").agg(F.max_by(F.struct(*others), "length").alias("_network"))
    return addresses.join(found, F.col(address_col) == F.col("_of"), "left").select(*addresses.columns, "_network.*")
