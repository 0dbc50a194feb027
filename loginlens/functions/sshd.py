"""The accepted OpenSSH log-line grammar and its time formats.

A line is accepted when, from its first character and case-sensitively, it
reads::

    line    = time WS host WS "sshd" [ "[" digits "]" ] ":" WS message
    time    = YYYY-MM-DD "T" hh:mm:ss [ "." digits ] [ "Z" / ("+" / "-") hh:mm ]
            / Mmm WS 1-2 digits WS hh:mm:ss
    message = action " for " [ "invalid user " ] user " from " ip " port " digits anything
    action  = "Failed password" / "Accepted password" / "Accepted publickey"

``WS`` is a run of white space as Python's ``str.isspace`` defines it
(including U+001C..U+001F, U+0085 and U+00A0); ``host``, ``user`` and ``ip``
are runs of anything else.  The first ``from ... port ...`` wins, so a
username cannot contain one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.times import micros_to_ntz

# Unicode white space as Python's regular expressions see it: the ASCII
# controls \t \n \v \f \r and U+001C..U+001F, U+0085, and every space,
# line and paragraph separator.
_WS_UNICODE = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"
# The same set restricted to ASCII, for the (common) all-ASCII lines; simple
# ASCII classes make the regex several times faster.
_WS_ASCII = r"\t\n\x0B\f\r\x1C-\x1F "

ISO_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?"
AUTH_ACTIONS = ("Failed password", "Accepted password", "Accepted publickey")


def _grammar(ws_chars: str) -> dict[str, str]:
    ws, non_ws = f"[{ws_chars}]", f"[^{ws_chars}]"
    syslog = rf"[A-Z][a-z]{{2}}{ws}+[0-9]{{1,2}}{ws}+[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    return {
        # (?d): only LF ends a line, as in Python, so "." also matches CR, U+0085, ...
        "record": rf"(?d)^({ISO_TIME}|{syslog}){ws}++({non_ws}++){ws}++sshd(?:\[[0-9]++\])?:{ws}+(.+)$",
        # what an account ran: everything after the first COMMAND=
        "sudo": rf"(?d)^({ISO_TIME}|{syslog}){ws}++({non_ws}++){ws}++sudo(?:\[[0-9]++\])?:{ws}+({non_ws}++) : .*?COMMAND=(.*)$",
        "attempt": (
            rf"(?d)^({'|'.join(AUTH_ACTIONS)}) for (?:invalid user )?({non_ws}+)"
            rf" from ({non_ws}++) port ([0-9]++)"
        ),
        "syslog_parts": rf"^([A-Z][a-z]{{2}}){ws}+([0-9]{{1,2}}){ws}+([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})$",
        "time_token": rf"(?d)^({ISO_TIME}|{syslog})",
    }


UNICODE = _grammar(_WS_UNICODE)
ASCII = _grammar(_WS_ASCII)

SSHD_RECORD = UNICODE["record"]
AUTH_ATTEMPT = UNICODE["attempt"]
TIME_TOKEN = UNICODE["time_token"]


def is_ascii(text: Column) -> Column:
    """True when every character is ASCII (one byte per character)."""
    return F.length(text) == F.octet_length(text)


def split_match(text: Column, pattern: str, groups: int) -> Column:
    """The first ``groups`` capture groups of ``pattern`` in ``text`` as an
    array, or null when it does not match, in one regex pass.

    The match is replaced by its groups joined with LF, which a line can
    never hold (lines are split on LF), then split again. The array of one
    element hands the replaced text on, so that the pattern runs only once.
    """
    joined = "\n".join(f"${i}" for i in range(1, groups + 1)) + "\n"
    replaced = F.when(~text.contains("\n"), F.regexp_replace(text, pattern, joined))
    parts = lambda r: F.when(r.contains("\n"), F.slice(F.split(r, "\n", groups + 1), 1, groups))
    return F.transform(F.array(replaced), parts)[0]


def split_grammar(text: Column, name: str, groups: int) -> Column:
    """:func:`split_match` with the named grammar pattern, taking the fast
    ASCII form of the pattern for all-ASCII text."""
    return F.when(is_ascii(text), split_match(text, ASCII[name], groups)).otherwise(
        split_match(text, UNICODE[name], groups)
    )


# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_ISO_PARTS = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def strip_terminators(raw: Column) -> Column:
    """The line without its trailing CR and LF characters."""
    return F.rtrim(raw, F.lit("\r\n"))


def _days_from_civil(y: Column, m: Column, d: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date (integer math only)."""
    yy = y - F.when(m <= 2, 1).otherwise(0)
    era = F.floor(yy / 400)
    yoe = yy - era * 400
    mp = F.pmod(m + 9, F.lit(12))
    doy = F.floor((mp * 153 + 2) / 5) + d - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return era * 146097 + doe - 719468


def _days_in_month(y: Column, m: Column) -> Column:
    leap = (F.pmod(y, F.lit(4)) == 0) & ((F.pmod(y, F.lit(100)) != 0) | (F.pmod(y, F.lit(400)) == 0))
    return (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(m.isin(4, 6, 9, 11), 30)
        .when(leap, 29)
        .otherwise(28)
    )


def add_event_time(
    df: DataFrame, time_col: str, year_col: str, t_out: str = "t", offset_out: str = "utc_offset_minutes"
) -> DataFrame:
    """Parse ``time_col`` into an instant (``t_out``, epoch microseconds, null
    when invalid) and its written offset in minutes (``offset_out``).

    ISO times: a fraction is truncated to microseconds, ``Z`` or no zone
    means UTC, and offsets must be under 24 hours.  Syslog times are read in
    the year in ``year_col``, in UTC.  Impossible dates, hour 24, second 60
    and year 0 give null.  The local time minus the offset is the instant.
    """
    text = F.col(time_col)
    x = df.withColumns(
        {"_tm_iso": split_match(text, _ISO_PARTS, 8), "_tm_sys": split_grammar(text, "syslog_parts", 5)}
    )
    iso_parts, sys_parts = F.col("_tm_iso"), F.col("_tm_sys")
    iso, sys_ = iso_parts.isNotNull(), sys_parts.isNotNull()

    def iso_part(i: int) -> Column:
        return iso_parts[i - 1]

    def sys_part(i: int) -> Column:
        return sys_parts[i - 1]

    month_names = F.array(*[F.lit(m) for m in MONTHS])
    x = x.withColumns(
        {
            "_tm_y": F.when(iso, iso_part(1).try_cast("int")).when(sys_, F.col(year_col).cast("int")),
            "_tm_m": F.when(iso, iso_part(2).try_cast("int")).when(
                sys_, F.array_position(month_names, sys_part(1)).cast("int")
            ),
            "_tm_d": F.when(iso, iso_part(3)).when(sys_, sys_part(2)).try_cast("int"),
            "_tm_h": F.when(iso, iso_part(4)).when(sys_, sys_part(3)).try_cast("int"),
            "_tm_mi": F.when(iso, iso_part(5)).when(sys_, sys_part(4)).try_cast("int"),
            "_tm_s": F.when(iso, iso_part(6)).when(sys_, sys_part(5)).try_cast("int"),
            "_tm_frac": F.when(iso, F.rpad(F.substr(iso_part(7), F.lit(1), F.lit(6)), 6, "0").try_cast("long")).otherwise(
                F.lit(0).cast("long")
            ),
            "_tm_zone": F.when(iso, iso_part(8)).otherwise(F.lit("")),
        }
    )
    zone = F.col("_tm_zone")
    zone_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        F.when(F.substr(zone, F.lit(1), F.lit(1)) == "-", -1).otherwise(1)
        * (
            F.substr(zone, F.lit(2), F.lit(2)).try_cast("int") * 60
            + F.substr(zone, F.lit(5), F.lit(2)).try_cast("int")
        )
    )
    x = x.withColumn("_tm_off", zone_minutes.cast("int"))
    y, m, d = F.col("_tm_y"), F.col("_tm_m"), F.col("_tm_d")
    h, mi, s = F.col("_tm_h"), F.col("_tm_mi"), F.col("_tm_s")
    valid = (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= _days_in_month(y, m))
        & h.between(0, 23)
        & mi.between(0, 59)
        & s.between(0, 59)
        & (F.abs(F.col("_tm_off")) < 1440)
    )
    seconds = _days_from_civil(y, m, d) * 86400 + h * 3600 + mi * 60 + s - F.col("_tm_off").cast("long") * 60
    instant = seconds.cast("long") * 1_000_000 + F.col("_tm_frac")
    x = x.withColumns(
        {
            t_out: F.when(F.coalesce(valid, F.lit(False)), instant),
            offset_out: F.when(F.coalesce(valid, F.lit(False)), F.col("_tm_off")),
        }
    )
    return x.drop(*[c for c in x.columns if c.startswith("_tm_")])


def _latest_year_with(leap_day: Column, year: Column) -> Column:
    """The latest year up to ``year`` that has the day: 29 February needs a leap year."""
    leap = year - F.pmod(year, F.lit(4))
    century = (F.pmod(leap, F.lit(100)) == 0) & (F.pmod(leap, F.lit(400)) != 0)
    return F.when(leap_day, F.when(century, leap - 4).otherwise(leap)).otherwise(year)


def add_dated_time(df: DataFrame, time_col: str, received_col: str, out: str, ahead_us: int = 86_400_000_000) -> DataFrame:
    """Add ``out``, the instant (epoch microseconds) of a syslog time without a year.

    It is the latest one written so that lies at most ``ahead_us`` after the line was
    received, since clocks may run ahead. Null where the receipt is unknown or no
    year has such a day.
    """
    limit = F.unix_micros(received_col) + ahead_us
    leap_day = F.col(time_col).rlike(r"^Feb\s+29\b")
    last_year = F.year(micros_to_ntz(limit))
    x = df.withColumn("_year", _latest_year_with(leap_day, last_year))
    x = add_event_time(x, time_col, "_year", "_latest", "_offset")
    x = x.withColumn("_year", _latest_year_with(leap_day, F.col("_year") - 1))
    x = add_event_time(x, time_col, "_year", "_earlier", "_offset")
    dated = F.when(F.col("_latest") <= limit, F.col("_latest")).otherwise(F.col("_earlier"))
    return x.withColumn(out, F.when(F.col(received_col).isNotNull(), dated)).drop("_year", "_latest", "_earlier", "_offset")


def words(line: Column) -> Column:
    """The runs of characters other than white space in a line; an empty text may come
    first or last."""
    return F.split(line, f"[{_WS_UNICODE}]+", -1)
