"""Detect daily usage anomalies that may indicate fraud, such as call resale or roaming abuse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from dialstar.business import MINUTES, POSTPAID, PREPAID
from dialstar.functions.columns import bit_mask
from dialstar.functions.dates import day_of
from dialstar.functions.telecom import is_roaming
from dialstar.operators.skew import broadcast_if_small
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

SIGNALS = (
    "calls",
    "call_minutes",
    "active_hours",
    "night_records",
    "roaming_charge",
    "charge",
)

_NIGHT_END_HOUR = 5
# Weight, in days, of the peer-group prior used to smooth a customer's own history.
_PEER_DAYS = 10
# Floor on the standard deviation, for signals with very low variance within a peer group.
_MIN_STDDEV = 0.5


def usage_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alert_score: float = 6.0,
) -> DataFrame:
    """Score each customer-day by how far its usage exceeds the customer's baseline.

    ``fraud_score`` is in standard deviations, ``main_signal`` names its largest component, and
    ``is_suspicious`` flags scores at or above ``alert_score``. The peer-group baselines are
    written to ``usage_norms``.
    """
    staging = Staging(spark, data_dir)
    customer_days = materialize(
        daily_signals(staging.usage, staging.services, staging.customers)
    )
    baselines = Store(spark, output_dir).publish(
        "usage_norms", compute_peer_baselines(customer_days)
    )
    scored = score_daily_anomalies(customer_days, baselines)
    return scored.withColumn("is_suspicious", col("fraud_score") >= alert_score)


def daily_signals(
    usage: DataFrame, services: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate :data:`SIGNALS` by customer and day, and add the customer's ``peer_group``."""
    is_call = col("unit_of_measure") == MINUTES
    hour = F.hour("usage_start")

    def sum_positive(amount: Column) -> Column:
        return F.sum(greatest(amount, lit(0))).cast("double")

    active_hours_mask = bit_or(bit_mask(hour))
    customer_days = (
        usage.join(broadcast_if_small(services), "service_id", "left")
        .groupBy("customer_id", day_of("usage_start").alias("usage_date"))
        .agg(
            count_if(is_call).alias("calls"),
            sum_positive(when(is_call, col("quantity"))).alias("call_minutes"),
            bit_count(active_hours_mask).alias("active_hours"),
            count_if(hour < _NIGHT_END_HOUR).alias("night_records"),
            sum_positive(when(is_roaming(), col("charge"))).alias("roaming_charge"),
            sum_positive(col("charge")).alias("charge"),
        )
    )
    peer_groups = customers.filter(col("customer_type").isin(PREPAID, POSTPAID)).select(
        "customer_id", col("customer_type").alias("peer_group")
    )
    return customer_days.join(peer_groups, "customer_id", "left").fillna(
        "Other", "peer_group"
    )


def compute_peer_baselines(customer_days: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each log-transformed signal per peer group.

    Only days with a positive signal are included. Otherwise any roaming would be an outlier.
    """
    agg_exprs = []
    for signal in SIGNALS:
        log_signal = when(col(signal) > 0, log1p(signal))
        agg_exprs += [
            zeroifnull(avg(log_signal)).alias(f"{signal}_mean"),
            greatest(stddev_pop(log_signal), lit(_MIN_STDDEV)).alias(
                f"{signal}_spread"
            ),
        ]
    return customer_days.groupBy("peer_group").agg(*agg_exprs)


def score_daily_anomalies(customer_days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute a z-score per signal, floored at zero, and combine them with the L2 norm.

    Half of the expected value is the peer-group mean, so a line that is abused from its first
    day is still detected. The other half is the smoothed mean of the customer's previous days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("usage_date")
    history_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)

    def clipped_z_score(signal: str) -> Column:
        residual = log1p(signal) - col(f"{signal}_mean")
        customer_offset = F.sum(residual).over(history_window) / (
            count("*").over(history_window) + _PEER_DAYS
        )
        z_score = (residual - zeroifnull(customer_offset) / 2) / col(f"{signal}_spread")
        return greatest(z_score, lit(0.0))

    z_scores = {signal: col(f"{signal}_excess") for signal in SIGNALS}
    max_z_score = greatest(*z_scores.values())
    main_signal = coalesce(
        *(when(z == max_z_score, name) for name, z in z_scores.items())
    )
    return (
        customer_days.join(broadcast_if_small(baselines), "peer_group")
        .withColumns(
            {f"{signal}_excess": clipped_z_score(signal) for signal in SIGNALS}
        )
        .select(
            "customer_id",
            "usage_date",
            *SIGNALS,
            F.round(sqrt(sum(z**2 for z in z_scores.values())), 6).alias("fraud_score"),
            when(max_z_score > 0, main_signal).alias("main_signal"),
        )
    )
