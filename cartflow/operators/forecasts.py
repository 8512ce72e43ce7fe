"""Forecasts of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast the units of each item on the last ``horizon`` dates of ``daily`` from the dates before.

    ``daily`` has ``item_id``, ``day`` and ``units``, with a row for every item and
    date; it is read several times, so pass a stored table.  The forecast is the
    item's mean day times the weekday's share in all demand.  Single items sell
    too little to show a week's rhythm, so all of them share one, and only
    as much of it as chance doesn't explain.  Without earlier dates there are no rows.
    """
    last = daily.agg(F.max("day")).scalar()
    ahead = F.col("day") > F.date_sub(last, horizon)
    past, weekday = daily.where(~ahead), F.dayofweek("day").alias("weekday")

    # One row per date, then per weekday, however many items there are.
    totals = past.groupBy("day").agg(F.sum("units").alias("total")).select(weekday, "total")
    rhythm = totals.groupBy("weekday").agg(F.avg("total").alias("mean"), F.var_pop("total").alias("spread"), F.count("*").alias("days"))
    overall = rhythm.agg(
        (F.sum(F.col("mean") * F.col("days")) / F.sum("days")).alias("all_mean"),
        # Variance of one date's total around the mean of its weekday.
        F.try_divide(F.sum(F.col("spread") * F.col("days")), F.sum(F.col("days") - 1)).alias("noise"),
    )
    surplus = F.col("mean") - F.col("all_mean")
    real = F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("noise") / F.col("days"), surplus * surplus))
    shares = rhythm.crossJoin(overall).select("weekday", (1 + real * F.try_divide(surplus, F.col("all_mean"))).alias("share"))

    level = past.groupBy("item_id").agg(F.avg("units").alias("level"))
    return (
        daily.where(ahead)
        .select("item_id", "day", "units", weekday)
        .join(level, "item_id")
        .join(shares, "weekday", "left")
        .select("item_id", "day", (F.col("level") * F.coalesce("share", F.lit(1.0))).alias("units_forecast"), "units")
    )
