"""Estimates from mergeable sketches, whose size does not grow with the number of apps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
)

from apptally.operators.daily import get_daily_rows, has_key
from apptally.schema import COUNT_COLUMNS

COVERAGE_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
_KLL_SKETCH_SIZE = 4_500


def estimate_app_coverage(metrics: DataFrame) -> DataFrame:
    """Estimate the distinct app count over the trailing 1, 7 and 30 days for each date."""
    sketches = (
        metrics.filter(has_key())
        .groupBy("scrape_date")
        .agg(hll_sketch_agg("app_id", _HLL_PRECISION_BITS).alias("apps"))
    )
    age = col("age")
    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(COVERAGE_DAYS) - 1)))
        )
        .groupBy(date_add("scrape_date", age).alias("scrape_date"))
        .agg(
            bool_or(age == 0).alias("has_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(when(age < days, col("apps")))).alias(
                    f"apps_{days}d"
                )
                for days in COVERAGE_DAYS
            ),
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def estimate_count_quantiles(metrics: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` per date and count column, with the number of apps that have a value.

    Each quantile is an exact input value; `percentile_approx` would convert the values to doubles.
    """
    sketches = (
        kll_sketch_agg_bigint(name, _KLL_SKETCH_SIZE).alias(name)
        for name in COUNT_COLUMNS
    )
    quantiles = kll_sketch_get_quantile_bigint("sketch", lit(list(QUANTILES.values())))
    return (
        get_daily_rows(metrics)
        .groupBy("scrape_date")
        .agg(*sketches)
        .unpivot("scrape_date", list(COUNT_COLUMNS), "field", "sketch")
        .withColumn("apps", kll_sketch_get_n_bigint("sketch"))
        .filter(col("apps") > 0)
        .withColumns({name: quantiles[i] for i, name in enumerate(QUANTILES)})
        .drop("sketch")
    )
