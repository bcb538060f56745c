"""Forecast the hourly record volume of each source."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrail.functions.times import HOUR_MICROS, micros_between, utc
from tallyrail.models.regression import report_error_metrics
from tallyrail.operators.records import create_entities_df, union_all
from tallyrail.sources.catalog import CORE_TABLES
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table

FORECAST_CUTOFF = utc("2025-12-18")
HOURS_PER_WEEK = 168
RECENT_WEEKS = 4
# Decay factor applied to a record's weight in the long-run profile for each week of age.
WEEKLY_DECAY = 0.97

# Recent record count at which an hour's own mean and the long-run profile are weighted equally.
TRUSTED_RECORDS = 1000
# Pseudocount added to both periods of the growth ratio, so that noise is not mistaken for a trend.
GROWTH_PRIOR_RECORDS = 500
# Log growth at which a level shift, such as a new source, is as likely as a trend.
GROWTH_UNCERTAINTY = 0.2

FORECAST = Table(
    "volume_forecast",
    {
        "entity": "string",
        "hour_start": "timestamp",
        "actual": "bigint",
        "forecast": "double",
        "baseline": "double",
    },
)


def forecast_record_volume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: datetime = FORECAST_CUTOFF,
    weeks: int = 2,
) -> DataFrame:
    """Return forecast and actual hourly counts of new records per entity for the weeks from the cutoff onward.

    The recent weekly volume is distributed using the hour-of-week seasonal profile of all
    records before the cutoff. It is extrapolated at the growth rate between the last two
    four-week periods, with larger rates damped more heavily. For high-volume hours, the
    hour's own recent mean outweighs the profile.
    """
    deployment = Installation.open(spark, data_dir, work_dir, CORE_TABLES)
    hourly_counts = _aggregate_by_hour_of_week(
        deployment.layers().core_records(), cut, weeks
    )
    recent_total, earlier_total, long_run_total = (
        F.sum(c).over(Window.partitionBy("entity"))
        for c in ("recent", "earlier", "long_run")
    )
    recent_weight = F.col("recent") / (F.col("recent") + TRUSTED_RECORDS)
    seasonal_estimate = (
        recent_total * F.col("long_run") / F.greatest(long_run_total, F.lit(1e-9))
    )
    fitted_df = hourly_counts.withColumns(
        {
            "level": (
                recent_weight * F.col("recent")
                + (1 - recent_weight) * seasonal_estimate
            )
            / RECENT_WEEKS,
            "growth": F.log(
                (recent_total + GROWTH_PRIOR_RECORDS)
                / (earlier_total + GROWTH_PRIOR_RECORDS)
            ),
        }
    )
    damped_growth = f"growth / (1 + pow(growth / {GROWTH_UNCERTAINTY}, 4))"
    trend = f"exp({damped_growth} * (week + {(RECENT_WEEKS + 1) / 2}) / {RECENT_WEEKS})"
    forecast_df = fitted_df.select(
        "*", F.posexplode("actuals").alias("week", "actual")
    ).withColumns(
        {
            "hour_start": F.lit(cut)
            + F.expr(f"make_dt_interval(0, int(week * {HOURS_PER_WEEK} + slot))"),
            "forecast": F.expr(f"level * {trend}"),
            "baseline": F.col("recent") / RECENT_WEEKS,
        }
    )
    stored_df = deployment.replace(FORECAST, forecast_df)
    scored_df = stored_df.withColumnsRenamed(
        {"actual": "label", "forecast": "prediction"}
    )
    report_error_metrics(
        deployment, F.concat("entity", F.lit("_volume")), scored_df, "mae"
    )
    return stored_df.drop("baseline")


def _aggregate_by_hour_of_week(
    records: DataFrame, cut: datetime, weeks: int
) -> DataFrame:
    """Compute pre-cutoff counts and post-cutoff ``actuals`` for each entity and all 168 hours of the week."""
    week_micros = HOUR_MICROS * HOURS_PER_WEEK
    binned_df = (
        records.filter(F.col("created_at") < cut + timedelta(weeks=weeks))
        .withColumn("micros", micros_between(F.lit(cut), "created_at"))
        .selectExpr(
            "entity",
            f"pmod(micros, {week_micros}) DIV {HOUR_MICROS} AS slot",
            f"(micros - pmod(micros, {week_micros})) DIV {week_micros} AS week",
        )
    )
    hour_spine = create_entities_df(records.sparkSession).selectExpr(
        "*", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS slot"
    )
    week = F.col("week")
    return (
        union_all([binned_df, hour_spine])
        .groupBy("entity", "slot")
        .agg(
            F.count_if(week.between(-RECENT_WEEKS, -1)).cast("double").alias("recent"),
            F.count_if(week.between(-2 * RECENT_WEEKS, -RECENT_WEEKS - 1)).alias(
                "earlier"
            ),
            F.sum(
                F.when(week < 0, F.pow(F.lit(WEEKLY_DECAY), -week)).otherwise(0)
            ).alias("long_run"),
            F.array(
                *(F.count_if(week == week_offset) for week_offset in range(weeks))
            ).alias("actuals"),
        )
    )
