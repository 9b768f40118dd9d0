"""Dashboard views that depend only on a published report's four datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.reshape import attach_summary, pivot_values, union_labeled
from macropanel.operators.spine import history_window
from macropanel.plans.report.publish import get_current_report
from macropanel.schemas import ENTITY
from macropanel.sources.catalog import query_tables
from macropanel.sources.tables import Location

# The dashboard's SQL query for each dataset.
STATEMENTS = {
    "fisher_gap": "SELECT * FROM fisher_gap ORDER BY date",
    "deposit_vs_loan": "SELECT * FROM deposit_vs_loan",
    "trend": "SELECT * FROM trend",
    "kpis": "SELECT * FROM kpis",
}
_REAL_YIELDS = {
    "mortgage_30y": "mortgage_real_yield",
    "deposit_savings": "deposit_real_yield",
}


def query_report(spark: SparkSession, out_dir: Location, sql: str) -> DataFrame:
    """Run ``sql`` against the latest complete report in ``out_dir``, using dataset names as table names.

    All four tables are resolved from one version record, so a query never mixes report versions.
    """
    return query_tables(spark, sql, **get_current_report(spark, out_dir).read(spark))


def union_datasets(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ENTITY
) -> DataFrame:
    """Union all datasets, adding a ``dataset`` column that identifies each row's source."""
    unioned = union_labeled(tables, "dataset")
    key_cols = ["dataset", *by, "date", "product"]
    return unioned.select(
        *key_cols, *(name for name in unioned.columns if name not in key_cols)
    )


def build_chart_rows(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ENTITY
) -> DataFrame:
    """Build monthly chart rows, numbered by date and joined to their panel's headline metrics."""
    chart_rows = tables["fisher_gap"].select(
        *by,
        "date",
        F.row_number().over(history_window(by)).cast("bigint").alias("point_no"),
        "dgs10",
        "inflation_yoy",
        "real_rate_10y",
    )
    for summary in (
        tables["kpis"].select(*by, "current_real_rate_10y"),
        pivot_values(
            tables["deposit_vs_loan"], "product", "real_yield", _REAL_YIELDS, by
        ),
        tables["trend"].select(*by, "trend_delta"),
    ):
        chart_rows = attach_summary(chart_rows, summary, by)
    return chart_rows
