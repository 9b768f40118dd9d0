"""Date spines, forward filling and lags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions.dates import (
    date_parameter,
    month_index,
    month_start,
    months_apart,
)


class Calendar(NamedTuple):
    """Date arithmetic for a frequency: count the periods between dates and shift a date by periods."""

    periods_apart: Callable[[Column, Column], Column]
    shift: Callable[[Column, Column], Column]


MONTHS = Calendar(months_apart, F.add_months)
WEEKS = Calendar(
    lambda end, start: (F.datediff(end, start) / 7).cast("int"),
    lambda date, weeks: F.date_add(date, weeks * 7),
)


def history_window(by: Sequence[str], order_col: str = "date") -> WindowSpec:
    """Return a window partitioned by panel and sorted by ``order_col`` ascending."""
    return Window.partitionBy(*by).orderBy(order_col)


def cumulative_window(by: Sequence[str], order_col: str = "date") -> WindowSpec:
    """Return a window from each panel's first row through the current row."""
    return history_window(by, order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def get_latest_date(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each panel's latest date, including rows with null values."""
    return df.groupBy(*by).agg(F.max("date").alias("latest_date"))


def build_month_spine(
    df: DataFrame, start: str | dt.date, by: Sequence[str]
) -> DataFrame:
    """Generate one row per ``month``, from the month of ``start`` through each panel's latest date."""
    first_month = month_start(F.lit(date_parameter(start)))
    month_span = months_apart("latest_date", first_month)
    offsets = F.explode(F.when(month_span >= 0, F.sequence(F.lit(0), month_span)))
    return (
        get_latest_date(df, by)
        .select(*by, offsets.alias("offset"))
        .select(*by, F.add_months(first_month, "offset").alias("month"))
    )


def align_to_spine(
    spine: DataFrame, monthly_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join ``monthly_df`` onto ``spine``, keeping empty months and dropping those outside it."""
    return spine.join(monthly_df, [*by, "month"], "left")


def forward_fill(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], order_col: str = "date"
) -> DataFrame:
    """Fill nulls with the last non-null value, with no lookback limit. Leading nulls remain null."""
    window = cumulative_window(by, order_col)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def fill_calendar(
    df: DataFrame,
    by: Sequence[str],
    calendar: Calendar = MONTHS,
    start: dt.date | None = None,
) -> DataFrame:
    """Insert missing periods and forward-fill rows keyed by ``date``, up to each panel's last date.

    The calendar begins at the panel's first row, or is padded with null rows from ``start`` if given.
    No row may precede ``start``. This is equivalent to left joining onto a date spine and forward
    filling, but avoids the join by exploding each row up to the next one.
    """
    value_cols = [name for name in df.columns if name not in (*by, "date")]
    window, date = history_window(by), F.col("date")

    first_offset = F.lit(0)
    if start is not None:
        start_offset = calendar.periods_apart(F.lit(start), date)
        first_offset = F.when(F.row_number().over(window) == 1, start_offset).otherwise(
            0
        )
    last_offset = calendar.periods_apart(F.col("_next_date"), date) - 1

    offset = F.col("_offset")
    return (
        forward_fill(df, value_cols, by)
        .withColumns(
            {"_first_offset": first_offset, "_next_date": F.lead(date).over(window)}
        )
        .withColumn(
            "_offset",
            F.explode(F.sequence("_first_offset", F.nvl(last_offset, F.lit(0)))),
        )
        .select(
            *by,
            calendar.shift(date, offset).alias("date"),
            *(F.when(offset >= 0, F.col(name)).alias(name) for name in value_cols),
        )
    )


def lag_periods(
    df: DataFrame, column: str, periods: int, output_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` as ``column`` lagged by ``periods`` rows. Assumes a gap-free calendar."""
    return df.withColumn(output_col, F.lag(column, periods).over(history_window(by)))


def lag_months(
    df: DataFrame,
    lags: dict[str, tuple[str, int]],
    by: Sequence[str],
    order_col: str = "month",
) -> DataFrame:
    """Add columns lagged by an exact number of calendar months, allowing for gaps in the data.

    ``lags`` maps each output column to ``(source column, months)``; negative months give a lead. A
    missing month yields null.
    """
    window = history_window(by, "_month_number")
    lag_exprs = {
        name: F.max(column).over(window.rangeBetween(-months, -months))
        for name, (column, months) in lags.items()
    }
    indexed_df = df.withColumn("_month_number", month_index(order_col))
    return indexed_df.withColumns(lag_exprs).drop("_month_number")
