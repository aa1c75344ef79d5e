"""Detection of major event days, which reliability metrics usually report separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, stddev, to_date

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.times import calendar_day
from gridorders.plans.impact import qualifying_interruptions
from gridorders.plans.orders import current_orders
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage


def major_event_days(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    beta: float = 2.5,
) -> DataFrame:
    """Return major event days and the number of orders created on each.

    These storm days inflate equipment totals. Following the IEEE 1366 2.5 beta method, a day is
    major if its log impact is more than `beta` standard deviations above the mean log impact of
    all days with positive impact. Days after the as-of date contain only misdated records and
    are excluded.
    """
    tables = Tables(spark, sources)
    events = qualifying_interruptions(tables["interruptions"], config)
    daily_totals = events.groupBy(to_date("reference_at").alias("calendar_day")).agg(
        count("*").alias("interruption_count"), F.sum("impact").alias("net_impact")
    )
    is_within_cutoff = col("calendar_day") <= calendar_day(config.as_of.date())
    impacted_days = checkpoint_to_storage(
        daily_totals.filter(is_within_cutoff).filter("net_impact > 0")
    )
    log_impact = log("net_impact")
    threshold = impacted_days.agg(
        exp(avg(log_impact) + beta * stddev(log_impact))
    ).scalar()

    orders = current_orders(tables["service_orders"])
    order_counts = orders.groupBy(to_date("created_at").alias("calendar_day")).agg(
        count("*").alias("orders_created")
    )
    major_days = impacted_days.withColumn("threshold", threshold).filter(
        "net_impact > threshold"
    )
    return major_days.join(order_counts, "calendar_day", "left").fillna(
        {"orders_created": 0}
    )
