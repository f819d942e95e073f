"""Tests for load jobs: stored and quarantined records, idempotency and order independence."""

from datetime import date

from pyspark.sql import functions as F

from stockplan.operators.forecast import FORECAST_SHEET
from stockplan.plans import audits, forecast, ordering, ordering_sql
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_table
from tests.support import add_rows, assert_same_rows, sorted_rows, run_sql


def test_draft_upserts_are_idempotent_and_order_independent(spark, rough_dir, tmp_path):
    drafts = read_table(spark, rough_dir, "order_drafts")
    order_book = ordering.OrderBook(spark, str(tmp_path), DEFAULT_SETTINGS.as_of)
    for batch_id in (2, 0, 1, 0):
        order_book.take(drafts.filter(F.col("draft_id") % 3 == batch_id))
    records = order_book.records.read().drop("received_at")
    assert_same_rows(records, run_sql(rough_dir, ordering_sql.UPSERT_ORDER_RECORDS))
    rejected_sql = f"SELECT draft_id, errors FROM ({ordering_sql.VALIDATED_DRAFTS}) WHERE errors IS NOT NULL"
    assert_same_rows(
        order_book.rejected.read().select("draft_id", "errors"),
        run_sql(rough_dir, rejected_sql),
    )


def test_workbooks_with_invalid_headers_are_quarantined(spark, tmp_path):
    def make_sheet_row(book_id, row_no, *cells):
        sheet = {
            "book_id": book_id,
            "saved_on": date(2021, 1, 1),
            "sheet": FORECAST_SHEET,
        }
        return sheet | {"row_no": row_no, "cells": cells}

    headers = [
        make_sheet_row(1, 2, "", "", "", "202101", "202102.0", "bad"),
        make_sheet_row(2, 2, "", "", "", "202101", "202113"),
        make_sheet_row(3, 2),
    ]
    add_rows(
        tmp_path,
        "sheet_rows",
        headers
        + [
            make_sheet_row(book_id, 3, "7.0", "美国站", "9", " 1.5 ")
            for book_id in (1, 2, 3, 4)
        ],
    )
    demand = forecast.load_forecast_workbooks(
        spark, str(tmp_path), out_dir=str(tmp_path), settings=Settings(horizon=2)
    )
    assert sorted_rows(demand) == [
        (1, "7", "us", 1, date(2021, 1, 1), 1, 1),
        (1, "7", "us", 2, date(2021, 2, 1), 0, 1),
    ]
    assert sorted_rows(
        Table(spark, f"{tmp_path}/quarantined_books").read(), "book_id", "problem"
    ) == [
        (2, "bad month heading"),
        (3, "bad month heading"),
        (4, "no header row"),
    ]


def test_rerunning_audit_overwrites_findings(spark, small_dir, tmp_path):
    audits.sales_audit_summary(spark, small_dir, out_dir=str(tmp_path))
    row = {"country": "us", "purchase_date": date(2021, 1, 1), "market_cap": 1.0}
    add_rows(
        tmp_path,
        "product_stats",
        [row | {"stat_id": 1, "price": 1.0}, row | {"stat_id": 2, "price": 0.0}],
    )
    audits.sales_audit_summary(spark, str(tmp_path), out_dir=str(tmp_path))
    findings = Table(spark, f"{tmp_path}/findings").read()
    assert sorted_rows(findings, "stat_id", "audit") == [
        (2, "repeated"),
        (2, "zero_price"),
    ]
