"""Detection parameters and their validation."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six rule parameters, in the order they are validated and reported.
PARAMETER_FIELDS = (
    "brute_force_threshold",
    "brute_force_window_minutes",
    "spray_user_threshold",
    "spray_window_minutes",
    "success_failure_threshold",
    "success_window_minutes",
)

MICROS_PER_MINUTE = 60_000_000


@dataclass(frozen=True)
class DetectionSettings:
    """Thresholds and window lengths of the three built-in rules.

    Every value must be at least 1; a bad value raises ``ValueError`` naming
    the first offending field, before any data is read.
    """

    brute_force_threshold: int = 5
    brute_force_window_minutes: int = 5
    spray_user_threshold: int = 4
    spray_window_minutes: int = 10
    success_failure_threshold: int = 3
    success_window_minutes: int = 10

    def __post_init__(self) -> None:
        for name in PARAMETER_FIELDS:
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    def to_dict(self) -> dict[str, int]:
        return asdict(self)

    def replace(self, **changes: int) -> DetectionSettings:
        values = self.to_dict()
        values.update(changes)
        return DetectionSettings(**values)

    @property
    def brute_force_window_us(self) -> int:
        return self.brute_force_window_minutes * MICROS_PER_MINUTE

    @property
    def spray_window_us(self) -> int:
        return self.spray_window_minutes * MICROS_PER_MINUTE

    @property
    def success_window_us(self) -> int:
        return self.success_window_minutes * MICROS_PER_MINUTE


DEFAULT_SETTINGS = DetectionSettings()


def first_invalid_field(prefix: str = "") -> Column:
    """Name of the first parameter column below 1, or null when all are valid.

    Columns are looked up as ``prefix + field`` so the check works on any
    table that stores the six parameters side by side.
    """
    expr = F.lit(None).cast("string")
    for name in reversed(PARAMETER_FIELDS):
        value = F.col(prefix + name)
        expr = F.when(value.isNull() | (value < 1), F.lit(name)).otherwise(expr)
    return expr
