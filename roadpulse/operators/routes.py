"""Graph traversal over the road network. Links use the ``road_links`` table schema."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    min_by,
    struct,
    xxhash64,
)

from roadpulse.functions.measures import finite_or_null
from roadpulse.functions.times import QUARTER_HOUR, slot_index, utc_hour
from roadpulse.operators.generic.grouping import apply_per_key
from roadpulse.operators.generic.keyed import join_lookup, compute_global_aggregate
from roadpulse.operators.generic.ordering import rows_before, scan
from roadpulse.operators.generic.passes import find_reachable, propagate_min
from roadpulse.operators.history import filter_congested_readings
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.session import materialize

_SECONDS_PER_METRE_AT_1_KMH = 3.6


def propagate_upstream(
    rows: DataFrame, links: DataFrame, *extra_keys: str
) -> DataFrame:
    """Replace each row's ``road_id`` with its upstream roads, also joining on ``extra_keys``."""
    incoming_links = links.withColumnRenamed("to_road", "road_id")
    joined = join_lookup(rows, incoming_links, [*extra_keys, "road_id"])
    return joined.drop("road_id").withColumnRenamed("from_road", "road_id")


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return the distinct ``(from_road, to_road)`` pairs, excluding self-loops."""
    return (
        links.filter("from_road != to_road").select("from_road", "to_road").distinct()
    )


def find_queue_heads(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(quarter, road_id, queue)`` for each congested road at the head of a queue.

    In a quarter hour's graph of congested roads, a *head* belongs to a strongly connected component
    with no outgoing links. Its ``queue`` counts the roads that can reach it, including itself.

    Heads in the same component share a queue, which is traversed once, from the head with the
    lowest hash rank. Only roads that rank lowest among those they reach are candidates, which
    rules out most other roads.
    """
    quarter = slot_index("event_ts", QUARTER_HOUR).alias("quarter")
    cell_keys = ["quarter", "road_id"]
    congested_cells = (
        filter_timed_readings(filter_congested_readings(readings))
        .select(quarter, "road_id")
        .dropna()
    )
    congested_cells = materialize(congested_cells.distinct())
    congested_links = materialize(
        _find_links_between_cells(congested_cells, deduplicate_links(links))
    )

    hash_rank = struct(xxhash64(*cell_keys).alias("draw"), col("road_id").alias("road"))
    min_ranks = propagate_min(
        congested_cells.withColumn("lowest", hash_rank),
        "lowest",
        lambda rows: propagate_upstream(rows, congested_links, "quarter"),
    )

    # Moving upstream on reversed links goes downstream, so one traversal covers both directions.
    reversed_links = congested_links.select(
        "quarter", "to_road", "from_road", lit(False)
    )
    bidirectional_links = congested_links.withColumn("is_queue", lit(True)).union(
        reversed_links
    )
    candidates = min_ranks.filter("lowest.road = road_id").select(
        *cell_keys,
        col("road_id").alias("start"),
        explode(lit([True, False])).alias("is_queue")
    )
    reachable = find_reachable(
        candidates,
        lambda rows: propagate_upstream(
            rows, bidirectional_links, "quarter", "is_queue"
        ),
    )

    reaches_start = col("is_queue") | (col("lowest.road") == col("start"))
    queues = (
        join_lookup(reachable, min_ranks, cell_keys)
        .groupBy("quarter", "start")
        .agg(
            count_if("is_queue").alias("queue"),
            bool_and(reaches_start).alias("is_head"),
        )
    )
    heads = join_lookup(
        reachable.filter("NOT is_queue"), queues.filter("is_head"), ["quarter", "start"]
    )
    return heads.select(*cell_keys, "queue")


def rank_bottlenecks(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Rank the roads returned by ``find_queue_heads`` by total queue size, largest first."""
    road_stats = (
        find_queue_heads(readings, links)
        .groupBy("road_id")
        .agg(
            count("*").alias("head_quarters"),
            F.sum("queue").alias("queue_total"),
            F.max("queue").alias("max_queue"),
        )
    )
    add_rank = partial(
        scan, order=[desc("queue_total"), "road_id"], n_worse=rows_before()
    )
    ranked = apply_per_key(
        materialize(road_stats.withColumn("network", lit(0))), ["network"], add_rank
    )
    return ranked.select(
        "road_id", (col("n_worse") + 1).alias("place"), *road_stats.columns[1:]
    )


def travel_times(
    readings: DataFrame, links: DataFrame, destination: str | None = None
) -> DataFrame:
    """Compute the shortest ``travel_seconds`` to ``destination`` per linked road and hour of day.

    Each link uses its source road's mean speed for that hour, falling back to the network mean if
    the road has no readings. The time is null where no route exists. The destination defaults to
    the road with the most positive-speed readings.
    """
    valid_readings = filter_timed_readings(
        readings.filter(finite_or_null("average_speed") > 0).dropna(subset="road_id")
    )
    hourly_stats = materialize(
        valid_readings.groupBy(
            "road_id", utc_hour("event_ts").alias("hour_of_day")
        ).agg(F.sum("average_speed").alias("speed_sum"), count("*").alias("n_speeds"))
    )
    mean_speed = F.sum("speed_sum") / F.sum("n_speeds")
    network_speeds = dict(hourly_stats.groupBy("hour_of_day").agg(mean_speed).collect())
    exploded_hours = explode(lit(list(network_speeds)).cast("array<int>")).alias(
        "hour_of_day"
    )
    fallback_speeds = lit([network_speeds.get(hour) for hour in range(24)]).cast(
        "array<double>"
    )

    valid_links = links.dropna(subset=["from_road", "to_road"]).filter("length_m > 0")
    shortest_links = valid_links.groupBy("from_road", "to_road").agg(
        F.min("length_m").alias("length_m")
    )
    source_stats = hourly_stats.withColumnRenamed("road_id", "from_road")
    speed = coalesce(
        col("speed_sum") / col("n_speeds"), get(fallback_speeds, "hour_of_day")
    )
    seconds = (_SECONDS_PER_METRE_AT_1_KMH * col("length_m") / speed).alias("seconds")
    hourly_links = join_lookup(
        shortest_links.select("*", exploded_hours),
        source_stats,
        ["from_road", "hour_of_day"],
        "left",
    )
    hourly_links = materialize(
        hourly_links.select("hour_of_day", "from_road", "to_road", seconds)
    )

    def extend_paths_upstream(rows: DataFrame) -> DataFrame:
        total_seconds = col("travel_seconds") + col("seconds")
        return propagate_upstream(rows, hourly_links, "hour_of_day").withColumn(
            "travel_seconds", total_seconds
        )

    roads = valid_links.select(
        explode(array("from_road", "to_road")).alias("road_id")
    ).distinct()
    road_hours = roads.select("road_id", exploded_hours)
    target = (
        _find_busiest_road(hourly_stats) if destination is None else lit(destination)
    )
    initial_times = road_hours.filter(col("road_id") == target).withColumn(
        "travel_seconds", lit(0.0)
    )
    shortest_times = propagate_min(
        initial_times, "travel_seconds", extend_paths_upstream
    )
    return join_lookup(road_hours, shortest_times, road_hours.columns, "left")


def _find_busiest_road(hourly_stats: DataFrame) -> Column:
    roads = hourly_stats.groupBy("road_id").agg((-F.sum("n_speeds")).alias("rarity"))
    return compute_global_aggregate(
        roads, min_by("road_id", struct("rarity", "road_id"))
    )


def _find_links_between_cells(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(quarter, from_road, to_road)`` where both roads are in that quarter's ``cells``."""
    outgoing_links = join_lookup(
        links, cells.withColumnRenamed("road_id", "from_road"), ["from_road"]
    )
    target_cells = cells.withColumnRenamed("road_id", "to_road")
    matched_links = join_lookup(
        outgoing_links, target_cells, target_cells.columns, "semi"
    )
    return matched_links.select("quarter", "from_road", "to_road")
