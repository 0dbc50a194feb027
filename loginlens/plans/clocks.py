"""Clock drift: how far each host's clock is off, judged by when its events arrived.

An event can't be received before it happened, and the quickest deliveries take next
to no time. The largest lead of an event's time over its receipt is therefore what the
host's clock was ahead that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.times import MICROS_PER_MINUTE
from loginlens.session import materialize


def utc_day(timestamp: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / (24 * 60 * MICROS_PER_MINUTE)).cast("int"))


def clock_leads(events: DataFrame, slowest_minutes: int = 60) -> DataFrame:
    """``hostname, day, events, clock_ahead_us`` per host and UTC day.

    Events received more than ``slowest_minutes`` after their own time were held up
    and say nothing about the clock, nor do those without ``received_at``; a day with
    no others has a null lead. A negative lead is a clock behind, or slow forwarding.
    """
    lead = F.unix_micros("timestamp") - F.unix_micros("received_at")
    prompt = F.when(lead >= -slowest_minutes * MICROS_PER_MINUTE, lead)
    return events.groupBy("hostname", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.max(prompt).alias("clock_ahead_us")
    )


def with_corrected_time(events: DataFrame, leads: DataFrame) -> DataFrame:
    """Add ``corrected_time``: the event's time less its host's lead on that day. Days
    without a lead keep their times."""
    known = leads.select(F.col("hostname").alias("_host"), F.col("day").alias("_day"), "clock_ahead_us")
    same = F.col("hostname").eqNullSafe(F.col("_host")) & utc_day(F.col("timestamp")).eqNullSafe(F.col("_day"))
    corrected = F.timestamp_micros(F.unix_micros("timestamp") - F.coalesce("clock_ahead_us", F.lit(0)))
    return events.join(known, same, "left").select(*events.columns, corrected.alias("corrected_time"))


def correct_clocks(events: DataFrame, slowest_minutes: int = 60) -> tuple[DataFrame, DataFrame]:
    """Measure all clocks and write the events with corrected times; returns the table
    of leads and that of the events."""
    leads = materialize(clock_leads(events, slowest_minutes))
    return leads, materialize(with_corrected_time(events, leads))
