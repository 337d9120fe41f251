"""The calendar dimension: date attributes, business days and business-day ordinals.

The calendar is generated, not read: one row per day of whole years, so its
size is bounded by the number of years (at most 366 per year) and it is safe
to broadcast into joins with facts of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions import business_day_flag, norm_key
from starweave.plans.catalog import conform, spec
from starweave.sinks.warehouse import Warehouse, publish
from starweave.sources.tables import Sources

# Company holidays that fall on the same date every year, as (month, day):
# New Year's Day, Independence Day and Christmas Day.
FIXED_HOLIDAYS: tuple[tuple[int, int], ...] = ((1, 1), (7, 4), (12, 25))


def build_dim_calendar(
    spark: SparkSession,
    first_year: int,
    last_year: int,
    holidays: Sequence[tuple[int, int]] = FIXED_HOLIDAYS,
    holiday_calendar: DataFrame | None = None,
) -> DataFrame:
    """One row per day from 1 January ``first_year`` to 31 December ``last_year``.

    Weeks start on Sunday (day 1) and week 1 may be partial, so the week
    number is ``floor((day_of_year + weekday(1 Jan) - 2) / 7) + 1`` rather
    than the ISO week. Business days are non-holiday Mondays to Fridays;
    their ordinals count business days on or before the date within the
    month, quarter and year, so they can be 0. ``holiday_calendar`` (``day``,
    ``kind``) names the holidays (kind HOLIDAY) and the days left out of the
    sales budget (BUDGET); without it, ``holidays`` fall on fixed dates.
    """
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))
        ).alias("day")
    )
    d = F.col("day")
    hol = F.lit(False)
    for m, dd in holidays:
        hol = hol | ((F.month(d) == m) & (F.dayofmonth(d) == dd))
    cal = days.select(
        "day",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int").alias("week_of_year"),
        F.trunc(d, "month").alias("month_start"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.trunc(d, "year").alias("year_start"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Y")).otherwise(F.lit("N")).alias("is_weekend"),
        F.when(hol, F.lit("Y")).otherwise(F.lit("N")).alias("is_holiday"),
    )
    if holiday_calendar is not None:
        kind = norm_key("kind")
        marked = holiday_calendar.groupBy(F.col("day").alias("_marked")).agg(
            F.max(kind == "HOLIDAY").alias("_holiday"), F.max(kind == "BUDGET").alias("_budget")
        )
        cal = cal.join(marked, cal["day"] == marked["_marked"], "left").withColumns(
            {"is_holiday": F.when(F.col("_holiday"), "Y").otherwise("N"), "is_budget_exception": F.when(F.col("_budget"), "Y").otherwise("N")}
        ).drop("_marked", "_holiday", "_budget")
    else:
        cal = cal.withColumn("is_budget_exception", F.lit("N"))
    cal = cal.withColumn("is_business_day", business_day_flag("is_holiday", "day_of_week"))
    biz = F.when(F.col("is_business_day") == "Y", 1).otherwise(0)
    upto = Window.unboundedPreceding, Window.currentRow
    wm = Window.partitionBy("year", "month").orderBy("day").rowsBetween(*upto)
    wq = Window.partitionBy("year", "quarter").orderBy("day").rowsBetween(*upto)
    wy = Window.partitionBy("year").orderBy("day").rowsBetween(*upto)
    whole_month = Window.partitionBy("year", "month")
    cal = (
        cal.withColumn("business_day_of_month", F.sum(biz).over(wm).cast("int"))
        .withColumn("business_day_of_quarter", F.sum(biz).over(wq).cast("int"))
        .withColumn("business_day_of_year", F.sum(biz).over(wy).cast("int"))
        .withColumn("month_end", F.last_day("day"))
        .withColumn("is_month_start", F.when(F.col("day") == F.col("month_start"), "Y").otherwise("N"))
        .withColumn("is_month_end", F.when(F.col("day") == F.col("month_end"), "Y").otherwise("N"))
        .withColumn("first_business_day", F.min(F.when(F.col("is_business_day") == "Y", F.col("day"))).over(whole_month))
        .withColumn("last_business_day", F.max(F.when(F.col("is_business_day") == "Y", F.col("day"))).over(whole_month))
        .withColumn("is_first_business_day_of_month", F.when(F.col("day") == F.col("first_business_day"), F.lit("Y")).otherwise(F.lit("N")))
        .withColumn("is_last_business_day_of_month", F.when(F.col("day") == F.col("last_business_day"), F.lit("Y")).otherwise(F.lit("N")))
    )
    return conform(cal, "dim_calendar")


def calendar_years_of(df: DataFrame, date_col: str) -> tuple[int, int]:
    """First and last calendar year of a date column (one aggregated row to the driver)."""
    row = df.agg(F.min(F.year(date_col)), F.max(F.year(date_col))).first()
    return int(row[0]), int(row[1])


def dim_calendar_from(spark: SparkSession, src: Sources) -> DataFrame:
    """The calendar of the years that the sales lines' order dates span, with the company's holidays."""
    return build_dim_calendar(spark, *calendar_years_of(src.sales_line, "order_date"), holiday_calendar=src.holiday_calendar)


def dim_calendar_job(spark: SparkSession, source_root: str) -> DataFrame:
    """Publish the calendar for the whole years that the sales lines' order dates span."""
    return publish(Warehouse.fresh(spark, "dim_calendar"), spec("dim_calendar"), lambda: dim_calendar_from(spark, Sources(spark, source_root)))
