"""Jobs that compute ordering plans and maintain order records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import ordering
from stockplan.operators.forecast import month_column, explode_demand_series
from stockplan.operators.keyed import drop_missing
from stockplan.operators.stock import (
    RepeatScope,
    compute_domestic_stock,
    compute_stock_position,
)
from stockplan.operators.validation import (
    Template,
    conform_to_template,
    conform_json,
    fail_on_errors,
    build_order_template,
    find_rule_violations,
    template_schema,
)
from stockplan.plans import forecast
from stockplan.plans.inputs import read_planned_demand, read_stock_snapshot
from stockplan.session import make_temp_path, stage
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sinks.changes import ChangeLog
from stockplan.sinks.database import DatabaseTable
from stockplan.sinks.reports import write_report
from stockplan.sinks.table import Table
from stockplan.sources.tables import SCHEMAS, read_forecast, read_table

DRAFT_COLUMNS = ("draft_id", "received_at", "payload")
REJECTED_DRAFT_SCHEMA = f"{SCHEMAS['order_drafts']}, errors string"


def clean_sku_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU mapping rows that have a parent SKU to ship from."""
    return ordering.clean_sku_map(read_table(spark, data_dir, "sku_map"))


def ordering_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    share: ordering.ShareBasis = "cumulative",
    repeat_scope: RepeatScope = "sku",
) -> DataFrame:
    """Compute and write each product's net position for the ordering month, allocated across its sites."""
    out_dir = out_dir or make_temp_path(spark, "ordering")
    return Table(spark, f"{out_dir}/ordering_plan").replace(
        _build_ordering_plan(spark, data_dir, settings, share, repeat_scope)
    )


def ordering_plan_period_share(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ordering plan with sites weighted by demand in the ordering month, so shares sum to 1."""
    return _build_ordering_plan(spark, data_dir, settings, share="period")


def ordering_plan_legacy(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ordering plan with domestic totals deduplicated globally, to reconcile with legacy plans."""
    return _build_ordering_plan(spark, data_dir, settings, repeat_scope="global")


def site_share_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each site's share of its product's demand in the ordering month as CSV."""
    out_dir = out_dir or make_temp_path(spark, "site-shares")
    primary_forecast_df = read_forecast(spark, data_dir, "primary_forecasts", settings)
    demand_df = ordering.attach_ratio(
        primary_forecast_df, read_table(spark, data_dir, "sku_map")
    ).select(
        "sku",
        "site",
        "ratio",
        F.col(month_column("qty", settings.period)).alias("demand"),
    )
    return write_report(ordering.with_site_share(demand_df), f"{out_dir}/site_shares")


def sku_net_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's net demand and net position for every month of the horizon."""
    position_df = compute_stock_position(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    return ordering.net_demand(
        read_planned_demand(spark, data_dir, settings), position_df
    )


def whole_unit_allocation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each product's domestic stock to its sites by demand, in whole units that preserve the total."""
    month = settings.period.replace(day=1)
    demand_df = explode_demand_series(
        read_planned_demand(spark, data_dir, settings)
    ).filter(F.col("month") == month)
    domestic_stock_df = compute_domestic_stock(
        read_stock_snapshot(spark, data_dir, settings), settings.sku_rules
    )
    return ordering.allocate_whole_units(demand_df, domestic_stock_df)


def ordering_plan_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    target: DatabaseTable | None = None,
) -> DataFrame:
    """Conform the ordering plan to the order schema and overwrite the order table, in Parquet or ``target``.

    An invalid field value fails the job and leaves the existing table unchanged.
    """
    template = build_order_template(settings.as_of)
    table = target or Table(
        spark,
        f"{out_dir or make_temp_path(spark, 'orders')}/orders",
        template_schema(template),
    )
    return table.replace(
        fail_on_errors(
            conform_to_template(
                _build_ordering_plan(spark, data_dir, settings), template
            )
        ).drop("errors")
    )


def validate_order_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    template: Template | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate order drafts, write valid records and quarantine the rest. If ``strict``, fail on any invalid draft."""
    out_dir = out_dir or make_temp_path(spark, "drafts")
    template = template or build_order_template(settings.as_of)
    validated_df = conform_json(
        read_table(spark, data_dir, "order_drafts").distinct(),
        "payload",
        template,
        keep=DRAFT_COLUMNS,
    )
    validated_df = stage(fail_on_errors(validated_df) if strict else validated_df)
    valid_table = Table(
        spark,
        f"{out_dir}/valid_orders",
        f"draft_id bigint, {template_schema(template)}",
    )
    valid_table.replace(validated_df.filter("errors IS NULL"))
    Table(spark, f"{out_dir}/rejected_drafts", REJECTED_DRAFT_SCHEMA).replace(
        drop_missing(validated_df, "errors")
    )
    return validated_df.drop("received_at", "payload")


def order_rule_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    template: Template | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find and quarantine schema-valid drafts that violate a cross-field rule. If ``strict``, fail on any violation."""
    out_dir = out_dir or make_temp_path(spark, "drafts")
    template = template or build_order_template(settings.as_of)
    drafts_df = stage(
        conform_json(
            read_table(spark, data_dir, "order_drafts").distinct(),
            "payload",
            template,
            DRAFT_COLUMNS,
        )
    )
    violations_df = stage(find_rule_violations(drafts_df, "payload", template))
    if strict and (violation := violations_df.first()):
        raise ValueError(
            f"Draft {violation.draft_id} for {violation.sku} breaks the rule {violation.rule_name}"
        )
    errors_col = F.array_join(F.sort_array(F.collect_set("rule_name")), ",").alias(
        "errors"
    )
    Table(spark, f"{out_dir}/inconsistent_drafts", REJECTED_DRAFT_SCHEMA).replace(
        violations_df.groupBy(*DRAFT_COLUMNS).agg(errors_col)
    )
    return violations_df.select(
        "draft_id", "rule_name", "sku", "site", "stated", "expected"
    )


def upsert_order_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    since: date = date(2021, 5, 18),
) -> DataFrame:
    """Upsert drafts received on or after ``since`` into the order book, seeding a new book with earlier drafts."""
    order_book = OrderBook(
        spark, out_dir or make_temp_path(spark, "order-book"), settings.as_of
    )
    drafts_df = read_table(spark, data_dir, "order_drafts")
    if not order_book.records.exists():
        order_book.take(drafts_df.filter(F.col("received_at") < since))
    order_book.take(drafts_df.filter(F.col("received_at") >= since))
    return order_book.records.read().drop("received_at")


class OrderBook:
    """Storage for the latest order record per product and site, and for rejected drafts."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: date):
        self.template = build_order_template(as_of)
        schema = f"{template_schema(self.template)}, draft_id bigint, received_at timestamp_ntz"
        self.records = ChangeLog(
            spark, f"{base_dir}/order_book", schema, ["sku", "site"]
        )
        self.rejected = Table(
            spark, f"{base_dir}/order_book_rejects", REJECTED_DRAFT_SCHEMA
        )

    def take(self, drafts_df: DataFrame) -> None:
        """Validate and upsert a batch of drafts. This is idempotent, and batches may arrive out of order."""
        validated_df = stage(
            conform_json(
                drafts_df.distinct(), "payload", self.template, keep=DRAFT_COLUMNS
            )
        )
        self.rejected.append(
            self.rejected.unseen(drop_missing(validated_df, "errors"), ["draft_id"])
        )
        valid_df = validated_df.filter("errors IS NULL").drop("payload", "errors")
        self.records.update(
            ordering.upsert_orders(
                self.records.matching(valid_df.select(self.records.keys)), valid_df
            )
        )


def _build_ordering_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    share: ordering.ShareBasis = "cumulative",
    repeat_scope: RepeatScope = "sku",
) -> DataFrame:
    demand_df = ordering.period_demand(
        forecast.combine_forecasts(spark, data_dir, settings=settings), settings.period
    )
    position_df = compute_stock_position(
        read_stock_snapshot(spark, data_dir, settings), settings, repeat_scope
    )
    return ordering.ordering_plan(
        demand_df, position_df, read_table(spark, data_dir, "sku_map"), share
    )
