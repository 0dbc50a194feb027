"""String helpers built from Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isprintable() rejects: control, format, surrogate,
# private-use and unassigned code points and all separators except the space.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}\p{Zs}&&[^ ]]"


def _escape_char(c: Column) -> Column:
    code = F.ascii(c)
    return (
        F.when(code <= 0xFF, F.format_string("\\x%02x", code))
        .when(code <= 0xFFFF, F.format_string("\\u%04x", code))
        .otherwise(F.format_string("\\U%08x", code))
    )


def python_repr(s: Column) -> Column:
    """The text Python's ``repr()`` gives for a string.

    Single quotes unless the text holds a single quote and no double quote;
    backslashes and the chosen quote are escaped, ``\\t``, ``\\n`` and
    ``\\r`` are spelled out, and other non-printable characters become
    ``\\xNN``, ``\\uNNNN`` or ``\\UNNNNNNNN``.
    """
    use_double = s.contains("'") & ~s.contains('"')
    body = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    body = F.when(use_double, body).otherwise(F.replace(body, F.lit("'"), F.lit("\\'")))
    body = F.replace(body, F.lit("\t"), F.lit("\\t"))
    body = F.replace(body, F.lit("\n"), F.lit("\\n"))
    body = F.replace(body, F.lit("\r"), F.lit("\\r"))
    escaped = F.array_join(
        F.transform(
            F.split(body, ""),
            lambda c: F.when(c.rlike(NON_PRINTABLE), _escape_char(c)).otherwise(c),
        ),
        "",
    )
    body = F.when(body.rlike(NON_PRINTABLE), escaped).otherwise(body)
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, body, quote)
