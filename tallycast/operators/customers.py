"""Per-customer aggregations of cleaned invoices: spend, recency and churn.

Each starts with a groupBy that Spark partially aggregates before the shuffle, so a heavily
skewed customer key contributes only one row per task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import elapsed_days, month_end, shift_days
from tallycast.functions.numeric import money_mean, money_sum, ratio_to_mean
from tallycast.operators.lookup import Lookup
from tallycast.operators.series import fill_gaps

CHURN_WINDOW_DAYS = 90
RFM_COLUMNS = ("recency", "frequency", "monetary")


def filter_recent_invoices(
    invoices: DataFrame, days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Return invoices strictly after the cutoff, which is ``days`` before the latest invoice."""
    cutoff = invoices.agg(shift_days(F.max("invoice_ts"), -days)).scalar()
    return invoices.filter(F.col("invoice_ts") > cutoff)


def aggregate_customer_activity(invoices: DataFrame) -> DataFrame:
    """Aggregate latest invoice time, invoice count and spend per customer. Supports streaming."""
    return invoices.groupBy("customer").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.count("*").alias("frequency"),
        money_sum(F.col("amount")).alias("monetary"),
    )


def rfm_with_churn(
    activity: DataFrame,
    window_days: int = CHURN_WINDOW_DAYS,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Add recency and a churn flag to the materialized output of ``aggregate_customer_activity``.

    Recency is the number of whole days until ``snapshot``, which defaults to one day after the
    latest invoice. A customer has churned if they made no purchase in the ``window_days`` up to
    the latest invoice.
    """
    latest_ts = activity.agg(F.max("last_ts")).scalar()
    snapshot_ts = (
        F.lit(snapshot.isoformat()).cast("timestamp_ntz")
        if snapshot
        else shift_days(latest_ts, 1)
    )
    return activity.select(
        "customer",
        "last_ts",
        elapsed_days(F.col("last_ts"), snapshot_ts).alias("recency"),
        "frequency",
        "monetary",
        (F.col("last_ts") <= shift_days(latest_ts, -window_days))
        .cast("int")
        .alias("churn"),
    )


def compute_customer_means(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("customer").agg(
        F.count("*").alias("cust_count"), money_mean(F.col("amount")).alias("cust_mean")
    )


def with_ratio_to_mean(
    invoices: DataFrame, means: Lookup, default_mean: float | None = None
) -> DataFrame:
    """Add the ratio of each amount to its customer's mean, falling back to ``default_mean``."""
    mean = F.coalesce("cust_mean", F.lit(default_mean))
    return means.attach(invoices).withColumn(
        "ratio", ratio_to_mean(F.col("amount"), mean)
    )


def compute_churn_history(
    invoices: DataFrame, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Compute the cumulative customer count and churn rate at each month end.

    Avoids a cross join of customers and months by emitting a delta when a customer is acquired,
    churns or reactivates, then taking a running total of the deltas.
    """
    customer_months = invoices.groupBy(
        "customer", month_end(F.col("invoice_ts")).alias("ds")
    ).agg(F.max("invoice_ts").alias("last_ts"))
    customer_window = Window.partitionBy("customer").orderBy("ds")
    # A churn window that expires exactly on a month boundary belongs to the month that is ending.
    expiry_ts = shift_days(F.col("last_ts"), window_days) - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    customer_months = customer_months.withColumn(
        "lapse_ds", month_end(expiry_ts)
    ).withColumns(
        {
            "arrives": F.lag("ds").over(customer_window).isNull(),
            "returns": F.lag("lapse_ds").over(customer_window) < F.col("ds"),
            "stays": F.lead("ds").over(customer_window) <= F.col("lapse_ds"),
        }
    )
    purchase_delta = _monthly_delta_struct(
        "ds", F.lit(1), _flag_to_int("arrives"), -_flag_to_int("returns")
    )
    churn_delta = _monthly_delta_struct(
        "lapse_ds", F.lit(0), F.lit(0), 1 - _flag_to_int("stays")
    )
    count_columns = ["buyers", "arrivals", "lapses"]
    deltas = customer_months.select(F.inline(F.array(purchase_delta, churn_delta)))
    deltas = deltas.groupBy("ds").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )

    # Only one row per month remains, so these unpartitioned windows are small for any input size.
    running_window = Window.orderBy("ds")
    forward_window = running_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    totals = fill_gaps(deltas, [], count_columns).select(
        "ds",
        F.sum("arrivals").over(running_window).alias("n_customers"),
        F.sum("lapses").over(running_window).alias("n_churned"),
        F.max("buyers").over(forward_window).alias("buyers_to_come"),
    )
    return (
        totals.filter(F.col("buyers_to_come") > 0)
        .drop("buyers_to_come")
        .withColumn("churn_rate", F.col("n_churned") / F.col("n_customers"))
    )


def _flag_to_int(flag: str) -> Column:
    return F.when(F.col(flag), 1).otherwise(0)


def _monthly_delta_struct(
    month: str, buyers: Column, new_customers: Column, churn_delta: Column
) -> Column:
    return F.struct(
        F.col(month).alias("ds"),
        buyers.alias("buyers"),
        new_customers.alias("arrivals"),
        churn_delta.alias("lapses"),
    )
