"""Claim cost reports. `payments` is the output of `models.claims.claim_payments`; all sums are exact."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.codes import is_well_formed, normalize_code
from carehouse.functions.dates import days_between, month_index
from carehouse.functions.numbers import TOTAL_TYPE, sum_amounts, zero_if_null
from carehouse.models.claims import AMOUNT_COLUMNS
from carehouse.operators.frames import prevent_filter_pushdown, subtotals
from carehouse.operators.joins import lookup_join
from carehouse.operators.ordered import running_total, with_running_aggregates
from carehouse.operators.quantiles import approximate_quantiles, exact_quantiles


def claim_utilization(payments: DataFrame) -> DataFrame:
    """Aggregate claims, claimants, amount paid and days to payment by cause and provider classification."""
    return (
        payments.withColumn("days", days_between("occurrence_date", "payment_date"))
        .groupBy("cause", "provider_classification")
        .agg(
            F.count("*").alias("claim_rows"),
            F.count_distinct("claim_id").alias("claims"),
            F.count_distinct("certificate_number").alias("claimants"),
            sum_amounts("paid").alias("paid_total"),
            F.avg("days").alias("mean_days_to_payment"),
            F.max("days").alias("max_days_to_payment"),
        )
    )


def accounting_rollup(payments: DataFrame) -> DataFrame:
    """Sum the five amount columns by accounting month and province, with monthly subtotals and a grand total."""
    amount_sums = [sum_amounts(col_name).alias(col_name) for col_name in AMOUNT_COLUMNS]
    state_totals = payments.groupBy("accounting_month", "state").agg(
        F.count("*").alias("claim_rows"), *amount_sums
    )
    grouping_sets = {
        "state": ["accounting_month", "state"],
        "month": ["accounting_month"],
        "all": [],
    }
    return subtotals(
        state_totals,
        grouping_sets,
        zero_if_null(F.sum("claim_rows")).alias("claim_rows"),
        *amount_sums
    )


def development_triangle(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute incremental and cumulative payments by occurrence month and development lag, up to `as_of`."""
    lag = F.col("lag")
    lag_totals = (
        prevent_filter_pushdown(
            payments.select("occurrence_date", "payment_date", "paid")
        )
        .filter(F.col("payment_date").between(F.col("occurrence_date"), F.lit(as_of)))
        .groupBy(
            F.trunc("occurrence_date", "month").alias("occurrence_month"),
            (month_index("payment_date") - month_index("occurrence_date")).alias("lag"),
        )
        .agg(F.count("*").alias("payments"), sum_amounts("paid").alias("paid_total"))
    )
    development_window = Window.partitionBy("occurrence_month").orderBy(lag)
    # Fill gaps by exploding each row into its own lag and any missing lags since the previous row.
    gap_filled = lag_totals.withColumns(
        {
            "paid_before": F.sum("paid_total").over(development_window)
            - F.col("paid_total"),
            "lags": F.sequence(F.lag(lag, 1, -1).over(development_window) + 1, lag),
        }
    ).withColumn("lag_months", F.explode("lags"))
    is_observed_lag = F.col("lag_months") == lag
    incremental_paid = (
        F.when(is_observed_lag, F.col("paid_total")).otherwise(0).cast(TOTAL_TYPE)
    )
    return gap_filled.select(
        "occurrence_month",
        "lag_months",
        F.when(is_observed_lag, F.col("payments")).otherwise(0).alias("payments"),
        incremental_paid.alias("paid_total"),
        (F.col("paid_before") + incremental_paid)
        .cast(TOTAL_TYPE)
        .alias("cumulative_paid"),
    )


def cost_concentration(payments: DataFrame) -> DataFrame:
    """Rank all certificates by amount paid, with the running total and its share of the grand total."""
    totals = (
        payments.filter(F.isnotnull("certificate_number"))
        .groupBy("certificate_number")
        .agg(F.count("*").alias("claim_rows"), sum_amounts("paid").alias("paid_total"))
    )
    ranked = with_running_aggregates(
        totals,
        [],
        [F.desc("paid_total"), "certificate_number"],
        rank_no=running_total(F.lit(1)),
        cumulative_paid=running_total("paid_total"),
    )
    cumulative_paid = F.col("cumulative_paid")
    share = F.try_divide(
        cumulative_paid.cast("double"),
        ranked.agg(F.sum("paid_total").cast("double")).scalar(),
    )
    return ranked.withColumns(
        {"cumulative_paid": cumulative_paid.cast(TOTAL_TYPE), "cumulative_share": share}
    )


def cost_outliers(
    payments: DataFrame, min_claims: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return payments more than `iqr_multiplier` interquartile ranges above the upper quartile for their diagnosis.

    Only positive payments are considered, and only for normalised codes with at least `min_claims` such payments.
    """
    code, paid = F.col("cie10_code"), F.col("paid")
    normalised = payments.select(
        "claim_id",
        normalize_code(code).alias("cie10_code"),
        "provider_classification",
        paid,
    )
    valid_payments = prevent_filter_pushdown(normalised).filter(
        (paid > 0) & is_well_formed(code)
    )
    quartiles = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    code_quartiles = (
        exact_quantiles(valid_payments, ["cie10_code"], "paid", quartiles)
        .filter(F.col("size") >= min_claims)
        .drop("size")
    )
    q1, q3 = map(F.col, quartiles)
    # There are only 288,600 well-formed codes, so the quartiles are always small enough to broadcast.
    return lookup_join(
        valid_payments, F.broadcast(code_quartiles), "cie10_code", "inner"
    ).filter(paid > q3 + iqr_multiplier * (q3 - q1))


def payment_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment per provider classification and occurrence year."""
    payments_with_year = payments.withColumn(
        "year", F.year("occurrence_date").cast("bigint")
    )
    percentiles = {"paid_p50": 0.5, "paid_p90": 0.9, "paid_p99": 0.99}
    estimates = approximate_quantiles(
        payments_with_year, ["provider_classification", "year"], "paid", percentiles
    )
    return estimates.withColumnRenamed("size", "claim_rows")
