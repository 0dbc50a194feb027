"""Stored parameter sets: validation and one detection run per valid set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.config import PARAMETER_FIELDS, DetectionSettings, first_invalid_field
from loginlens.plans import rules
from loginlens.plans.detection import load_events
from loginlens.session import run_folder
from loginlens.sources.tables import read_detection_settings


def validate_settings(settings: DataFrame) -> DataFrame:
    """Each stored set with ``valid`` and the first field's error message."""
    bad = first_invalid_field()
    return settings.select(
        "setting_id",
        "name",
        bad.isNull().alias("valid"),
        F.when(bad.isNotNull(), F.concat(bad, F.lit(" must be at least 1"))).alias("error"),
    )


def validate_detection_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored parameter set is usable, and why not."""
    return validate_settings(read_detection_settings(spark, base_dir))


def valid_settings(settings: DataFrame) -> list[tuple[int, DetectionSettings]]:
    """The valid stored sets as parameter objects.

    The parameter table is a small, fixed configuration table, so its rows
    are read on the driver to plan one detection run per set.
    """
    rows = validate_settings(settings).filter("valid").join(settings, ["setting_id", "name"]).collect()
    return [
        (r.setting_id, DetectionSettings(**{f: int(r[f]) for f in PARAMETER_FIELDS}))
        for r in sorted(rows, key=lambda r: r.setting_id)
    ]


def alerts_per_setting(events: DataFrame, settings: DataFrame) -> DataFrame:
    """detect_all once per valid stored set, tagged with its ``setting_id``."""
    out = None
    for setting_id, params in valid_settings(settings):
        alerts = rules.detect_all(events, params).select(
            F.lit(setting_id).cast("long").alias("setting_id"),
            "rule_id",
            "source_ip",
            "username",
            "first_seen",
            "last_seen",
            "event_count",
        )
        out = alerts if out is None else out.unionByName(alerts)
    if out is None:
        out = events.sparkSession.createDataFrame(
            [],
            "setting_id long, rule_id string, source_ip string, username string, "
            "first_seen timestamp, last_seen timestamp, event_count long",
        )
    return out


def detect_with_each_setting(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three rules once per valid stored parameter set. The other sets are
    written to a rejection list with their message."""
    settings = read_detection_settings(spark, base_dir)
    validate_settings(settings).filter("not valid").drop("valid").write.parquet(run_folder(spark, "rejected-settings"))
    return alerts_per_setting(load_events(spark, base_dir), settings)
