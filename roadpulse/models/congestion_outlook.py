"""Predict the probability that a road will be congested in the next hour."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lit,
    log,
    pmod,
    sin,
    when,
    zeroifnull,
)

from roadpulse.functions.measures import CONGESTION
from roadpulse.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_div,
    is_weekend,
    slot_index,
    slot_start,
)
from roadpulse.operators.generic.keyed import compute_global_aggregate
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.session import materialize

# Prior fraction of congested hours for a road with no history.
_PRIOR_CONGESTION_RATE = 0.1


def predict_last_day(readings: DataFrame) -> DataFrame:
    """Return the actual ``congested`` flag and its predicted ``probability`` for each road and
    hour of the latest date, using only data available at the start of that hour.

    A logistic regression is trained on the earlier dates. Unless they contain both classes, the
    probability falls back to the road's historical congestion rate for that hour of day.
    """
    examples = materialize(_with_features(_aggregate_road_hours(readings)))
    day = floor_div(col("hour"), 24)
    is_test = day == compute_global_aggregate(examples, F.max(day))
    examples = examples.withColumn("features", array_to_vector("features"))
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)

    if train_df.select("congested").distinct().count() == 2:
        estimator = LogisticRegression(
            regParam=0.001, maxIter=30, probabilityCol="chances"
        )
        model = estimator.fit(
            train_df.withColumn("label", col("congested").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("chances")[1]
    else:
        probability = col("usual_rate")
    return test_df.select(
        "road_id", "hour_ts", "congested", probability.alias("probability")
    )


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the test counts and ROC ``auc`` (null unless both classes occur)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(
        predictions.withColumn("label", col("congested").cast("double"))
    )
    has_both_classes = bool_or("congested") & ~bool_and("congested")
    return predictions.agg(
        count("*").alias("n_tested"),
        count_if("congested").alias("n_congested"),
        when(has_both_classes, auc).alias("auc"),
    )


def _aggregate_road_hours(readings: DataFrame) -> DataFrame:
    """Compute the congestion flag, peak occupancy and closing occupancy per road and hour."""
    occupancy = when(col("occupancy_rate").between(0, 100), col("occupancy_rate") / 100)
    in_last_quarter = pmod(slot_index("event_ts", QUARTER_HOUR), lit(4)) == 3
    return (
        filter_timed_readings(readings.dropna(subset="road_id"))
        .groupBy("road_id", slot_index("event_ts", HOUR).alias("hour"))
        .agg(
            bool_or(CONGESTION.matches()).alias("congested"),
            F.max(occupancy).alias("peak"),
            coalesce(avg(when(in_last_quarter, occupancy)), avg(occupancy)).alias(
                "closing"
            ),
        )
        .withColumn("hour_ts", slot_start(col("hour"), HOUR))
    )


def _with_features(road_hours: DataFrame) -> DataFrame:
    """Add ``usual_rate`` and ``features``. Windows end before the row's hour to avoid leakage."""
    hour_of_day = pmod("hour", lit(24))
    weekend = is_weekend("hour_ts")
    road_window = Window.partitionBy("road_id").orderBy("hour")
    history_window = road_window.rangeBetween(Window.unboundedPreceding, -1)
    prev_hour_window = road_window.rangeBetween(-1, -1)
    same_hour_window = history_window.partitionBy("road_id", hour_of_day, weekend)

    def smoothed_rate(window: WindowSpec, prior: Column | float) -> Column:
        return (count_if("congested").over(window) + prior) / (
            count("*").over(window) + 1
        )

    road_rate = smoothed_rate(history_window, _PRIOR_CONGESTION_RATE)
    usual_rate = smoothed_rate(same_hour_window, road_rate)
    road_peak = avg("peak").over(history_window)
    fourier_terms = [
        when(~weekend, trig_fn(hour_of_day * (2 * math.pi * harmonic / 24)))
        for harmonic in (1, 2, 3)
        for trig_fn in (sin, cos)
    ]
    features = [
        log(road_rate),
        log(usual_rate),
        coalesce(avg("peak").over(same_hour_window), road_peak),
        count_if("congested").over(prev_hour_window),
        coalesce(F.max("closing").over(prev_hour_window), road_peak),
        weekend,
        *fourier_terms,
    ]
    feature_array = array(*[zeroifnull(feature.cast("double")) for feature in features])
    return road_hours.withColumns({"usual_rate": usual_rate, "features": feature_array})
