"""Model results stored apart: missing ones count as empty, broken ones fail."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest

from shelfcast.plans.forecasts import report_results

DAY = datetime.date(2020, 1, 1)


def test_no_location_exists(spark, tmp_path):
    assert [tuple(r) for r in report_results(spark, [f"{tmp_path}/a", f"{tmp_path}/b"], ["good"]).collect()] == [("good", False, 0, None, None)]
