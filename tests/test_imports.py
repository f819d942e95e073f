"""Tests for importing planners' Excel workbooks into the input tables of the planning jobs."""

from datetime import date

import pytest
from stockplan.plans.imports import import_sheet_rows
from stockplan.settings import Settings

SETTINGS = Settings(horizon=2, forecast_months=3)
SITE_SHEET = [
    ["title"],
    ["SKU", "site", "note", 202105, 202106],
    [70000012, "美国站", 99, 1.5, "2.5"],
]


def test_rejects_unreadable_workbook(spark, tmp_path):
    (tmp_path / "broken.xlsx").write_text("no workbook")
    with pytest.raises(ValueError, match="broken.xlsx"):
        import_sheet_rows(spark, str(tmp_path))
