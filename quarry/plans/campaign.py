"""Campaign spend and weather jobs: daily Celsius means, the campaign weather
table and its versioned changes, spend by year and channel, running cost,
recency bands, cost shares, percentiles and top cost days."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import months_between_calendar
from quarry.functions.udfs import function_from_file
from quarry.operators.percentiles import exact_percentiles
from quarry.session import work_dir
from quarry.sources.tables import collapse_repeats, read_table
from quarry.store.tables import save_table, write_new_version

SPEND_KEY = ["campaign", "channel", "date"]
# Labels of the campaign weather table: below 0 degrees, above 25 degrees, otherwise.
COLD, HOT, MILD = "Brrrr!", "Too hot!", "Not really"
AS_OF = dt.date(2015, 1, 1)
DELETE_BEFORE = dt.date(2013, 12, 1)
# Versions of the rules that label temperatures.
RULES = Path(__file__).parents[1] / "rules"


def spend(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_spend")


def distinct_spend(spark: SparkSession, root: str) -> DataFrame:
    """One row per (campaign, channel, date): equal keys are delivered copies."""
    return collapse_repeats(spend(spark, root), SPEND_KEY)


def celsius(f) -> F.Column:
    """Fahrenheit to Celsius, rounded to two decimals."""
    return F.round((F.col(f) - F.lit(32)) * F.lit(5) / F.lit(9), 2)


def weather_rule_change(spark: SparkSession, root: str, old: str = f"{RULES}/v1/weather_label.py",
                        new: str = f"{RULES}/v2/weather_label.py", function: str = "label") -> DataFrame:
    """Weather readings that a new version of a labelling rule labels otherwise than the old one.

    ``old`` and ``new`` are code files with a ``function`` from a Celsius temperature (or None) to a label.
    """
    label = {name: F.udf(function_from_file(path, function), "string", useArrow=True)("temperature_c")
             for name, path in (("old_label", old), ("new_label", new))}
    readings = read_table(spark, root, "weather_readings").select(
        "postal_code", "date_valid_std", celsius("avg_temperature_air_2m_f").alias("temperature_c"))
    return readings.withColumns(label).where(~F.col("old_label").eqNullSafe(F.col("new_label")))


def weather_daily_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Mean Celsius temperature and reading count per postal code and day.

    A postal code with many readings is combined on the map side before the
    shuffle, so it does not load one task.
    """
    w = read_table(spark, root, "weather_readings")
    t = w.filter(F.col("avg_temperature_air_2m_f").isNotNull()).withColumn(
        "c", celsius("avg_temperature_air_2m_f"))
    return t.groupBy("postal_code", "date_valid_std").agg(
        F.avg("c").alias("avg_temperature_c"), F.count(F.lit(1)).alias("n_readings"))


def busiest_postal_code(readings: DataFrame) -> str:
    """The postal code with the most readings (smallest code on ties)."""
    top = (readings.groupBy("postal_code").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "postal_code").first())
    return top["postal_code"]


def temperature_label(t, hot: bool = True) -> F.Column:
    t = F.col(t)
    lab = F.when(t < 0, F.lit(COLD))
    if hot:
        lab = lab.when(t > 25, F.lit(HOT))
    return lab.otherwise(F.lit(MILD))


def spend_with_weather(spark: SparkSession, root: str, postal_code: str | None = None,
                       hot: bool = True) -> DataFrame:
    """Each spend row joined with the day's mean Celsius temperature at one postal code.

    The daily means hold one row per calendar day, a bounded table that Spark
    broadcasts to the spend rows.
    """
    readings = read_table(spark, root, "weather_readings")
    p = postal_code or busiest_postal_code(readings)
    daily = (readings.filter((F.col("postal_code") == p)
                             & F.col("avg_temperature_air_2m_f").isNotNull())
             .groupBy(F.col("date_valid_std").alias("date"))
             .agg(F.avg(celsius("avg_temperature_air_2m_f")).alias("avg_temperature")))
    joined = spend(spark, root).join(daily, "date")
    return joined.select("campaign", "channel", "date", "total_clicks", "total_cost", "ads_served",
                         "avg_temperature",
                         temperature_label("avg_temperature", hot).alias("is_it_cold"))


def campaign_weather_table(spark: SparkSession, root: str, postal_code: str | None = None,
                           name: str = "campaign_weather") -> DataFrame:
    """Spend joined with weather and labelled; overwrites the named output table."""
    df = spend_with_weather(spark, root, postal_code)
    return save_table(df, name, work_dir(spark, "tables", name))


def update_rows(df: DataFrame, assignments: dict, condition: F.Column) -> DataFrame:
    """Set columns on rows where ``condition`` is true; a null condition leaves the row."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(df: DataFrame, source: DataFrame, keys: list[str], assignments: dict) -> DataFrame:
    """Set columns of rows that match ``source`` on ``keys``; other rows are unchanged.

    ``assignments`` maps a column to an expression over ``source`` columns
    (prefixed ``src_``).  ``source`` must hold one row per key.
    """
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys])
    src = src.withColumn("_matched", F.lit(True))
    joined = df.join(src, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
    return out.select(*df.columns)


def delete_rows(df: DataFrame, condition: F.Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a null condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def campaign_table_update_delete(spark: SparkSession, root: str,
                                 name: str = "campaign_weather_v") -> DataFrame:
    """Write the cold-only campaign weather table, then version an update and a delete.

    The update labels days above 25 degrees ``Too hot!``; the delete removes
    days before 2013-12-01.  The result is written as a new version folder
    and the table name re-pointed to it, with the row counts before and after
    the delete noted beside it.
    """
    base = work_dir(spark, "tables", name)
    first, _ = write_new_version(spend_with_weather(spark, root, hot=False), name, base)
    updated = update_rows(first, {"is_it_cold": F.lit(HOT)}, F.col("avg_temperature") > 25)
    before = updated.count()
    changed = delete_rows(updated, F.col("date") < F.lit(DELETE_BEFORE))
    after = changed.count()
    table, _ = write_new_version(changed, name, base,
                                 note={"rows_before_delete": before, "rows_after_delete": after,
                                       "update": "is_it_cold = 'Too hot!' where avg_temperature > 25",
                                       "delete": f"date < {DELETE_BEFORE}"})
    return table


def spend_by_year_channel(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean cost per calendar year and channel, ordered by year and channel."""
    s = spend(spark, root)
    return (s.groupBy(F.year("date").alias("year"), "channel")
            .agg(F.sum("total_cost").alias("total_cost"),
                 F.avg(F.col("total_cost").cast("double")).alias("avg_cost"))
            .orderBy("year", "channel"))


def campaign_running_cost(spark: SparkSession, root: str) -> DataFrame:
    """Running total and previous row's cost per campaign and channel by date."""
    s = distinct_spend(spark, root)
    w = Window.partitionBy("campaign", "channel").orderBy("date")
    return s.select("campaign", "channel", "date", "total_cost",
                    F.sum("total_cost").over(w.rowsBetween(Window.unboundedPreceding, 0))
                    .cast("decimal(38,0)").alias("running_cost"),
                    F.lag("total_cost", 1).over(w).alias("previous_cost"))


def campaign_recency_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Last active day per campaign and channel, banded L5, L10 or LB by months before ``as_of``."""
    s = spend(spark, root)
    last = s.groupBy("campaign", "channel").agg(F.max("date").alias("last_day"))
    months = months_between_calendar(F.lit(as_of), F.col("last_day"))
    band = F.when(months <= 5, "L5").when(months <= 10, "L10").otherwise("LB")
    return last.select("campaign", "channel", "last_day", band.alias("last_period"))


def channel_cost_share(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's share of its campaign's total cost."""
    s = distinct_spend(spark, root)
    per = s.groupBy("campaign", "channel").agg(F.sum("total_cost").alias("channel_cost"))
    total = F.sum("channel_cost").over(Window.partitionBy("campaign"))
    return per.select("campaign", "channel", "channel_cost",
                      F.try_divide(F.col("channel_cost").cast("double"),
                                   total.cast("double")).alias("share"))


def channel_cost_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 5th, 50th and 95th percentiles of daily cost per channel."""
    p = exact_percentiles(distinct_spend(spark, root), "total_cost", [0.05, 0.5, 0.95], ["channel"])
    return p.select("channel", F.col("p0").alias("p05"), F.col("p1").alias("p50"),
                    F.col("p2").alias("p95"))


def campaign_top_cost_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most expensive campaign days, ties broken by campaign, channel and date.

    ``orderBy`` then ``limit`` plans a per-task top-k before the final merge;
    the rank is numbered over the k surviving rows only.
    """
    order = [F.desc("total_cost"), F.asc("campaign"), F.asc("channel"), F.asc("date")]
    top = distinct_spend(spark, root).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "campaign", "channel", "date", "total_cost")


def campaign_channel_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: its sorted distinct channels, first and last day, distinct days."""
    return spend(spark, root).groupBy("campaign").agg(
        F.sort_array(F.collect_set("channel")).alias("channels"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count_distinct("date").alias("n_days"))


# ----------------------------------------------- the same results stated in SQL

_C = "round((avg_temperature_air_2m_f - 32) * 5 / 9, 2)"

DAILY_CELSIUS_SQL = f"""
SELECT postal_code, date_valid_std, avg({_C}) AS avg_temperature_c, count(*) AS n_readings
FROM weather_readings WHERE avg_temperature_air_2m_f IS NOT NULL
GROUP BY postal_code, date_valid_std
"""

_BUSIEST = """(SELECT postal_code FROM weather_readings GROUP BY postal_code
               ORDER BY count(*) DESC, postal_code LIMIT 1)"""

_DAILY_AT_BUSIEST = f"""
SELECT date_valid_std AS date, avg({_C}) AS avg_temperature
FROM weather_readings
WHERE postal_code = {_BUSIEST} AND avg_temperature_air_2m_f IS NOT NULL
GROUP BY date_valid_std
"""

SPEND_WITH_WEATHER_SQL = f"""
SELECT s.campaign, s.channel, s.date, s.total_clicks, s.total_cost, s.ads_served,
       d.avg_temperature,
       CASE WHEN d.avg_temperature < 0 THEN '{COLD}' WHEN d.avg_temperature > 25 THEN '{HOT}'
            ELSE '{MILD}' END AS is_it_cold
FROM campaign_spend s JOIN ({_DAILY_AT_BUSIEST}) d ON s.date = d.date
"""

UPDATED_SPEND_WEATHER_SQL = f"""
WITH t AS ({SPEND_WITH_WEATHER_SQL})
SELECT * FROM t WHERE date >= DATE '{DELETE_BEFORE}'
"""

SPEND_BY_YEAR_CHANNEL_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, channel, sum(total_cost) AS total_cost,
       avg(total_cost)::DOUBLE AS avg_cost
FROM campaign_spend GROUP BY ALL
"""

_DISTINCT_SPEND = "SELECT DISTINCT * FROM campaign_spend"

RUNNING_COST_SQL = f"""
WITH s AS ({_DISTINCT_SPEND})
SELECT campaign, channel, date, total_cost,
       sum(total_cost) OVER (PARTITION BY campaign, channel ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost,
       lag(total_cost) OVER (PARTITION BY campaign, channel ORDER BY date) AS previous_cost
FROM s
"""

RECENCY_BANDS_SQL = f"""
WITH l AS (SELECT campaign, channel, max(date) AS last_day FROM campaign_spend GROUP BY ALL),
m AS (SELECT *, ({AS_OF.year} * 12 + {AS_OF.month}) - (year(last_day) * 12 + month(last_day))
             AS months FROM l)
SELECT campaign, channel, last_day,
       CASE WHEN months <= 5 THEN 'L5' WHEN months <= 10 THEN 'L10' ELSE 'LB' END AS last_period
FROM m
"""

CHANNEL_COST_SHARE_SQL = f"""
WITH c AS (SELECT campaign, channel, sum(total_cost) AS channel_cost FROM ({_DISTINCT_SPEND}) s
           GROUP BY ALL)
SELECT campaign, channel, channel_cost,
       channel_cost::DOUBLE / nullif(sum(channel_cost) OVER (PARTITION BY campaign), 0)::DOUBLE
         AS share
FROM c
"""

CHANNEL_COST_PERCENTILES_SQL = f"""
SELECT channel, quantile_cont(total_cost::DOUBLE, 0.05) AS p05,
       quantile_cont(total_cost::DOUBLE, 0.5) AS p50, quantile_cont(total_cost::DOUBLE, 0.95) AS p95
FROM ({_DISTINCT_SPEND}) s GROUP BY channel
"""

TOP_COST_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, campaign, channel, date) AS INTEGER)
         AS rank, campaign, channel, date, total_cost
FROM ({_DISTINCT_SPEND}) s
ORDER BY total_cost DESC, campaign, channel, date
LIMIT 10
"""

CAMPAIGN_CHANNEL_LISTS_SQL = """
SELECT campaign, list(DISTINCT channel ORDER BY channel) AS channels, min(date) AS first_day,
       max(date) AS last_day, count(DISTINCT date) AS n_days
FROM campaign_spend GROUP BY campaign
"""

RULE_CHANGE_SQL = """
WITH r AS (SELECT postal_code, date_valid_std, round((avg_temperature_air_2m_f - 32) * 5 / 9, 2) AS c FROM weather_readings)
SELECT postal_code, date_valid_std, c AS temperature_c, 'Not really' AS old_label, 'Too hot!' AS new_label
FROM r WHERE c > 25
"""
