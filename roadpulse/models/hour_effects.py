"""Road speeds adjusted for the sampling bias of sensors reporting at different hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from roadpulse.functions.times import HOUR, slot_index
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.session import materialize

# Over a century of hours, at 16 bytes each.
_MAX_BROADCAST_HOURS = 1_000_000


def adjusted_road_speed(readings: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Return each road's mean speed and its level in the model speed = road level + hour effect.

    The model is fitted by backfitting: each iteration sets the levels to the mean residual after
    subtracting the effects, then vice versa. Each clock hour of each date has its own effect.

    The road-hour aggregates are repartitioned by road once. All iterations reuse that shuffle and
    exchange only the effects.
    """
    road_hours = materialize(
        filter_timed_readings(readings)
        .dropna(subset=["road_id", "average_speed"])
        .groupBy("road_id", slot_index("event_ts", HOUR).alias("hour"))
        .agg(count("*").alias("n"), F.sum("average_speed").alias("speed_sum"))
    )
    can_broadcast = road_hours.select("hour").distinct().count() <= _MAX_BROADCAST_HOURS
    road_hours = road_hours.repartition("road_id")

    window = Window.partitionBy("road_id")
    residual_after_effect = col("speed_sum") - col("n") * col("effect")
    residual_after_level = col("speed_sum") - col("n") * col("level")
    fitted = road_hours.withColumn("effect", lit(0.0))
    for _ in range(n_iterations - 1):
        effects = (
            fitted.withColumn(
                "level",
                F.sum(residual_after_effect).over(window) / F.sum("n").over(window),
            )
            .groupBy("hour")
            .agg((F.sum(residual_after_level) / F.sum("n")).alias("effect"))
        )
        fitted = join_lookup(
            road_hours, broadcast(effects) if can_broadcast else effects, ["hour"]
        )

    return fitted.groupBy("road_id").agg(
        F.sum("n").alias("n_speeds"),
        (F.sum("speed_sum") / F.sum("n")).alias("avg_speed"),
        (F.sum(residual_after_effect) / F.sum("n")).alias("adjusted_speed"),
    )
