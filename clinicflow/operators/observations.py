"""Observation value profiles: how values are spread per code and unit.

A unit recorded two ways for one code, or values far outside a code's usual range,
show up here before they skew downstream measures. Every aggregate is partial, so a
code holding a large share of all observations is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.money import as_money, large_amount


def observation_value_summary(observation: DataFrame) -> DataFrame:
    """Per ``(observation_system, observation_code, value_unit)``: rows, rows with a
    numeric value, minimum, maximum and mean of the numeric values. The mean is an
    exact decimal mean rounded half-up to 4 places, or a double where a value is too large."""
    value = F.col("value_number")
    grouped = observation.groupBy("observation_system", "observation_code", "value_unit").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count(value).alias("valued_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(as_money(value)).alias("total"),
        F.sum(large_amount(value)).alias("large"),
    )
    count, total = F.col("valued_count"), F.col("total")
    exact = F.round(total / count.cast("decimal(20,0)"), 4).cast("double")
    with_large = (F.coalesce(total.cast("double"), F.lit(0.0)) + F.col("large")) / count
    mean = F.when(F.col("large").isNull(), exact).otherwise(with_large)
    return grouped.select(
        "observation_system",
        "observation_code",
        "value_unit",
        "observation_count",
        "valued_count",
        "min_value",
        "max_value",
        F.when(F.col("valued_count") > 0, mean).alias("mean_value"),
    )
