"""The rules agree with plain self-join SQL over the stored events."""

from __future__ import annotations

import importlib.resources

import pytest

from helpers import assert_same
from loginlens.plans import detection


def _sql(name: str) -> str:
    return importlib.resources.files("loginlens.plans").joinpath(name).read_text()


@pytest.mark.parametrize(
    "job, sql_file",
    [
        (detection.detect_brute_force, "brute_force_alerts.sql"),
        (detection.detect_password_spray, "password_spray_alerts.sql"),
        (detection.detect_success_after_failures, "success_after_failures_alerts.sql"),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd_dir"])
def test_rule_matches_self_join(spark, request, job, sql_file, folder):
    base = request.getfixturevalue(folder)
    n = assert_same(job(spark, base), _sql(sql_file), base)
    assert n > 0
