"""IP address validation and canonical spelling as Spark column expressions.

The rules follow Python's ``ipaddress.ip_address`` and ``str()`` of the
result, so that addresses group the same way however they were written:

* IPv4: exactly four decimal octets 0..255, ASCII digits, no leading zeros;
  printed as written.
* IPv6: up to eight hextets of 1-4 hex digits, at most one ``::``, an
  optional dotted-quad tail, an optional ``%zone`` (non-empty, without a
  second ``%``).  Printed in lower case without leading zeros, with the
  leftmost longest run of two or more zero hextets replaced by ``::``;
  IPv4-mapped addresses print as ``::ffff:a.b.c.d``; the zone is kept.

Anything else gives null.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.operators.fence import fence

# One decimal octet 0..255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_HEXTET = r"^[0-9a-fA-F]{1,4}\z"


def is_ipv4(text: Column) -> Column:
    """True when ``text`` is a valid dotted-quad IPv4 address."""
    return F.coalesce(text.rlike(_IPV4), F.lit(False))


def _ipv4_int(text: Column) -> Column:
    o = F.split(text, r"\.", -1)
    return (
        F.try_element_at(o, F.lit(1)).try_cast("long") * 16777216
        + F.try_element_at(o, F.lit(2)).try_cast("long") * 65536
        + F.try_element_at(o, F.lit(3)).try_cast("long") * 256
        + F.try_element_at(o, F.lit(4)).try_cast("long")
    )


def _hex(v: Column) -> Column:
    return F.lower(F.conv(v.cast("string"), 10, 16))


def add_canonical_ip(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out`` = canonical spelling of the address in ``src`` (or null).

    The work is staged over a few projections of named temporary columns so
    that no sub-expression is copied into many places of one large tree.
    """
    text = F.col(src)
    x = df.withColumns(
        {
            "_ip_zoned": text.contains("%"),
            "_ip_v4only": is_ipv4(text),
        }
    )
    zoned = F.col("_ip_zoned")
    x = x.withColumns(
        {
            "_ip_zone": F.when(zoned, F.substr(text, F.locate("%", text) + 1)),
            # Only text that is not IPv4 and holds a colon takes the IPv6 path.
            "_ip_parts0": F.when(
                ~F.col("_ip_v4only") & text.contains(":"),
                F.split(F.when(zoned, F.substring_index(text, "%", 1)).otherwise(text), ":", -1),
            ),
        }
    )
    parts0 = F.col("_ip_parts0")
    last0 = F.try_element_at(parts0, F.lit(-1))
    x = x.withColumns(
        {
            "_ip_has_v4": last0.contains("."),
            "_ip_v4_ok": is_ipv4(last0),
            "_ip_v4int": _ipv4_int(last0),
            "_ip_n0": F.size(parts0),
        }
    )
    v4 = F.col("_ip_v4int")
    v4_parts = F.array(_hex(F.floor(v4 / 65536)), _hex(F.pmod(v4, F.lit(65536))))
    x = x.withColumn(
        "_ip_parts",
        F.when(
            F.col("_ip_has_v4"), F.concat(F.slice(parts0, 1, F.greatest(F.col("_ip_n0") - 1, F.lit(0))), v4_parts)
        ).otherwise(parts0),
    )
    parts = F.col("_ip_parts")
    n = F.size(parts)
    x = x.withColumns(
        {
            "_ip_n": n,
            "_ip_interior": F.when(
                parts.isNotNull(),
                F.filter(
                    F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
                    lambda i: (i <= n - 2) & (F.try_element_at(parts, i + 1) == ""),
                ),
            ),
            "_ip_first_empty": F.try_element_at(parts, F.lit(1)) == "",
            "_ip_last_empty": F.try_element_at(parts, F.lit(-1)) == "",
        }
    )
    n = F.col("_ip_n")
    n_skip = F.size("_ip_interior")
    skip = F.try_element_at(F.col("_ip_interior"), F.lit(1))  # 0-based index of the '::'
    first_empty, last_empty = F.col("_ip_first_empty"), F.col("_ip_last_empty")
    hi = F.when(first_empty, skip - 1).otherwise(skip)
    lo = F.when(last_empty, n - skip - 2).otherwise(n - skip - 1)
    x = x.withColumns(
        {
            "_ip_nskip": n_skip,
            "_ip_hi": F.when(n_skip == 1, hi).otherwise(F.lit(8)),
            "_ip_lo": F.when(n_skip == 1, lo).otherwise(F.lit(0)),
        }
    )
    hi, lo, n_skip = F.col("_ip_hi"), F.col("_ip_lo"), F.col("_ip_nskip")
    skip_ok = (~first_empty | (hi == 0)) & (~last_empty | (lo == 0)) & ((F.lit(8) - (hi + lo)) >= 1)
    noskip_ok = (n == 8) & ~first_empty & ~last_empty
    hi_parts = F.slice(parts, 1, F.greatest(hi, F.lit(0)))
    lo_parts = F.slice(parts, F.greatest(n - lo + 1, F.lit(1)), F.greatest(lo, F.lit(0)))
    x = x.withColumns(
        {
            "_ip_shape_ok": (F.col("_ip_n0") >= 3)
            & (n <= 9)
            & (n_skip <= 1)
            & F.when(n_skip == 1, skip_ok).otherwise(noskip_ok),
            "_ip_groups": F.concat(
                hi_parts, F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - hi - lo, F.lit(0))), lo_parts
            ),
            "_ip_hex_ok": F.forall(F.concat(hi_parts, lo_parts), lambda h: h.rlike(_HEXTET)),
        }
    )
    x = x.withColumn(
        "_ip_values", F.transform("_ip_groups", lambda h: F.conv(h, 16, 10).try_cast("long"))
    )
    values = F.col("_ip_values")
    x = x.withColumn("_ip_hextets", F.transform(values, lambda v: _hex(v)))
    hextets = F.col("_ip_hextets")

    init = F.struct(
        F.lit(-1).alias("cs"), F.lit(0).alias("cl"), F.lit(-1).alias("bs"), F.lit(0).alias("bl")
    )

    def step(acc, i):
        is_zero = F.try_element_at(hextets, i + 1) == "0"
        cl = F.when(is_zero, acc["cl"] + 1).otherwise(F.lit(0))
        cs = F.when(is_zero, F.when(acc["cs"] == -1, i).otherwise(acc["cs"])).otherwise(F.lit(-1))
        better = is_zero & (cl > acc["bl"])
        return F.struct(
            cs.alias("cs"),
            cl.alias("cl"),
            F.when(better, cs).otherwise(acc["bs"]).alias("bs"),
            F.when(better, cl).otherwise(acc["bl"]).alias("bl"),
        )

    x = x.withColumn("_ip_run", F.when(hextets.isNotNull(), F.aggregate(F.sequence(F.lit(0), F.lit(7)), init, step)))
    bs, bl = F.col("_ip_run.bs"), F.col("_ip_run.bl")
    compressed = F.concat(
        F.array_join(F.slice(hextets, 1, F.greatest(bs, F.lit(0))), ":"),
        F.lit("::"),
        F.array_join(F.slice(hextets, F.greatest(bs + bl + 1, F.lit(1)), F.greatest(F.lit(8) - bs - bl, F.lit(0))), ":"),
    )
    mapped = F.forall(F.slice(values, 1, 5), lambda v: v == 0) & (F.try_element_at(values, F.lit(6)) == 65535)
    v7 = F.try_element_at(values, F.lit(7))
    v8 = F.try_element_at(values, F.lit(8))
    mapped_text = F.concat_ws(
        ".",
        F.floor(v7 / 256).cast("string"),
        F.pmod(v7, F.lit(256)).cast("string"),
        F.floor(v8 / 256).cast("string"),
        F.pmod(v8, F.lit(256)).cast("string"),
    )
    body = (
        F.when(mapped, F.concat(F.lit("::ffff:"), mapped_text))
        .when(bl > 1, compressed)
        .otherwise(F.array_join(hextets, ":"))
    )
    zone = F.col("_ip_zone")
    zone_ok = ~zoned | ((F.length(zone) > 0) & ~zone.contains("%"))
    v6_ok = F.coalesce(
        text.contains(":")
        & zone_ok
        & (~F.col("_ip_has_v4") | F.col("_ip_v4_ok"))
        & F.col("_ip_shape_ok")
        & F.col("_ip_hex_ok"),
        F.lit(False),
    )
    v6 = F.when(zoned, F.concat(body, F.lit("%"), zone)).otherwise(body)
    result = F.when(F.col("_ip_v4only"), text).when(v6_ok, v6)
    temp = [c for c in x.columns if c.startswith("_ip_")]
    return fence(x.withColumn(out, result).drop(*temp), [out])
