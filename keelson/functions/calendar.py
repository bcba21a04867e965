"""Calendar expressions: ISO weekday and week, Portuguese names, date keys, day series.

Names come from explicit lists rather than the JVM locale, so results do not
depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Portuguese weekday names, Monday (ISO 1) to Sunday (ISO 7), as report labels.
DAY_NAMES = ("Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira",
             "Sábado", "Domingo")
# The same names in lower case, as the Gold calendar stores them.
DAY_NAMES_LOWER = ("segunda-feira", "terça-feira", "quarta-feira", "quinta-feira", "sexta-feira",
                   "sábado", "domingo")
# Portuguese month names, January to December.
MONTH_NAMES = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
               "Setembro", "Outubro", "Novembro", "Dezembro")

# First and last day of the star schema's calendar.
DIM_DATE_START, DIM_DATE_END = "2020-01-01", "2027-12-31"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday: Monday = 1 .. Sunday = 7 (``dayofweek`` would give Sunday = 1)."""
    return (F.weekday(_c(d)) + 1).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(_c(d)).cast("int")


def name_lookup(index: Column, names: tuple[str, ...]) -> Column:
    """1-based lookup of ``index`` in a fixed list of labels."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp (null stays null)."""
    x = F.to_date(_c(d))
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_c(d)), "month")


def semester(d: Column | str) -> Column:
    return F.when(F.month(_c(d)) <= 6, F.lit(1)).otherwise(F.lit(2)).cast("int")


def days_between(start: Column, end: Column, name: str = "date") -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when start > end."""
    return F.explode(
        F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day")))
        .otherwise(F.array().cast("array<date>"))
    ).alias(name)


def date_series(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "date") -> DataFrame:
    """One row per day between two literal dates, both included.

    The days are generated by ``spark.range`` so a long span is split across
    tasks rather than built in one array.
    """
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    n = (e - s).days + 1
    if n <= 0:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(0, n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def calendar_dimension(spark: SparkSession, start: str = "2019-01-01", end: str = "2027-12-31") -> DataFrame:
    """Reporting calendar: capitalised names, integer ``year_month``, ``month_year`` label."""
    d = F.col("date")
    wd = iso_weekday(d)
    month_name = name_lookup(F.month(d), MONTH_NAMES)
    return date_series(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("short").alias("year"),
        F.dayofyear(d).cast("short").alias("day_of_year"),
        F.dayofmonth(d).cast("short").alias("day_of_month"),
        wd.cast("short").alias("day_of_week"),
        name_lookup(wd, DAY_NAMES).alias("day_name"),
        iso_week(d).cast("short").alias("week_of_year"),
        F.month(d).cast("short").alias("month"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("year_month"),
        F.concat(month_name, F.lit("/"), F.year(d).cast("string")).alias("month_year"),
        month_name.alias("month_name"),
        F.quarter(d).cast("short").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        semester(d).cast("short").alias("semester"),
        wd.isin(6, 7).alias("is_weekend"),
    )


def dim_date(spark: SparkSession, start: str = DIM_DATE_START, end: str = DIM_DATE_END) -> DataFrame:
    """Gold calendar: lower-case day names, text ``year_month``, ``trimestre`` label."""
    d = F.col("date")
    wd = iso_weekday(d)
    return date_series(spark, start, end).select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        wd.alias("iso_day_of_week"),
        name_lookup(wd, DAY_NAMES_LOWER).alias("day_name_pt"),
        iso_week(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        name_lookup(F.month(d), MONTH_NAMES).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        semester(d).alias("semester"),
        F.concat(F.lit("T"), F.quarter(d).cast("string")).alias("trimestre"),
        wd.isin(6, 7).alias("is_weekend"),
    )
