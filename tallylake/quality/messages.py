"""Message stream monitoring: payload schema drift and publish lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.calendar import (
    MICROSECOND,
    day_of,
    truncate_to_hour,
    epoch_micros,
)
from tallylake.functions.json import with_field_types
from tallylake.operators.joins import join_groups
from tallylake.operators.percentiles import exact_percentiles
from tallylake.streaming.payload import MAX_DELAY, PAYLOAD_FIELDS


def audit_payload_fields(messages: DataFrame) -> DataFrame:
    """Count payloads per day, top-level field and JSON type, including absent expected fields."""
    parsed = with_field_types(messages, "msg_value")
    # Nearly all messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = parsed.groupBy(
        day_of("published_at").alias("publish_date"), "names", "types"
    ).count()

    fields = F.array_union("names", F.lit(list(PAYLOAD_FIELDS)))
    position_from_end = F.array_position(F.reverse("names"), F.col("field")).cast("int")
    last_type = F.when(
        position_from_end > 0, F.element_at("types", -position_from_end)
    ).otherwise("absent")
    return (
        schema_counts.withColumn("field", F.explode(fields))
        .groupBy("publish_date", "field", last_type.alias("json_type"))
        .agg(F.sum("count").alias("messages"))
    )


def publish_lag(events: DataFrame) -> DataFrame:
    """Summarize the lag between payment creation and publication to the topic, per publish hour."""
    lag = epoch_micros("published_at") - epoch_micros("created_at")
    lag_counts = (
        events.where(F.col("created_at").isNotNull())
        .groupBy(
            truncate_to_hour("published_at").alias("publish_hour"), lag.alias("lag")
        )
        .count()
    )
    late_count = F.when(
        F.col("lag") > MAX_DELAY // MICROSECOND, F.col("count")
    ).otherwise(0)
    hourly_stats = lag_counts.groupBy("publish_hour").agg(
        F.sum("count").alias("messages"),
        F.sum(late_count).alias("late_messages"),
        F.max("lag").alias("max_lag_us"),
    )
    percentile_levels = {"p50_lag_us": 50, "p99_lag_us": 99}
    percentiles = exact_percentiles(
        lag_counts, ["publish_hour"], "lag", percentile_levels
    )
    return join_groups(hourly_stats, percentiles, ["publish_hour"]).select(
        "publish_hour", "messages", "late_messages", *percentile_levels, "max_lag_us"
    )
