"""Road network analysis based on shared sensors and co-occurring congestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from roadpulse.functions.times import QUARTER_HOUR, slot_index, slot_start
from roadpulse.operators.generic.components import (
    connected_components,
    link_to_min_node,
)
from roadpulse.operators.generic.keyed import explode_range, join_lookup
from roadpulse.operators.history import filter_congested_readings
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.session import materialize, get_shuffle_partitions

_ROADS_PER_TILE = 256


def find_road_groups(readings: DataFrame) -> DataFrame:
    """Group roads transitively linked by shared sensors; ``group_id`` is the minimum road ID."""
    sensor_roads = materialize(
        readings.select("sensor_id", "road_id").dropna().distinct()
    )
    components = connected_components(
        link_to_min_node(sensor_roads, ["sensor_id"], "road_id")
    )

    # All of a sensor's roads are in the same group, so count the sensor on only one of them.
    min_road_per_sensor = sensor_roads.groupBy("sensor_id").agg(
        F.min("road_id").alias("node")
    )
    roads = materialize(
        join_lookup(
            components, min_road_per_sensor.groupBy("node").count(), ["node"], "left"
        )
    )
    groups = roads.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("n_roads"),
        F.sum("count").alias("n_sensors"),
    )
    return join_lookup(roads, groups, ["component"]).select(
        col("node").alias("road_id"), "group_id", "n_roads", "n_sensors"
    )


def find_congested_cells(readings: DataFrame) -> DataFrame:
    """Return the distinct *cells* (road, zone, ``quarter`` hour) that have a congested reading."""
    quarter = slot_index("event_ts", QUARTER_HOUR).alias("quarter")
    cells = filter_timed_readings(filter_congested_readings(readings)).select(
        "road_id", "zone_name", quarter
    )
    return cells.dropna().distinct()


def cluster_cells(cells: DataFrame) -> DataFrame:
    """Add a ``cluster`` column that identifies each cell's connected component.

    Cells are adjacent if they share a road or a zone in the same or consecutive quarter hours. A
    zone's run of consecutive quarter hours is therefore already connected, so the graph only needs
    these runs as nodes, with edges from roads that span zones.
    """
    cells = materialize(cells)
    row_number = F.row_number().over(Window.partitionBy("zone_name").orderBy("quarter"))
    run_id = struct("zone_name", (col("quarter") - row_number).alias("number"))
    zone_runs = (
        cells.select("zone_name", "quarter").distinct().withColumn("node", run_id)
    )
    cells_with_node = join_lookup(cells, zone_runs, ["zone_name", "quarter"])

    # Cells on the same road are adjacent if they share a quarter-hour boundary.
    boundaries = explode_range(
        cells_with_node, "boundary", col("quarter"), col("quarter") + 1
    )
    components = connected_components(
        link_to_min_node(boundaries, ["road_id", "boundary"], "node")
    )
    clustered = join_lookup(cells_with_node, components, ["node"])
    return clustered.drop("node").withColumnRenamed("component", "cluster")


def find_congestion_clusters(readings: DataFrame) -> DataFrame:
    """Return the origin, start time, end time and extent of each network-wide congestion cluster."""
    clusters = (
        cluster_cells(find_congested_cells(readings))
        .groupBy("cluster")
        .agg(
            F.min(struct("quarter", "road_id", "zone_name")).alias("first"),
            slot_start(F.max("quarter") + 1, QUARTER_HOUR).alias("ended_at"),
            count("*").alias("n_cells"),
            count_distinct("road_id").alias("n_roads"),
            count_distinct("zone_name").alias("n_zones"),
        )
    )
    return clusters.select(
        slot_start(col("first.quarter"), QUARTER_HOUR).alias("started_at"),
        col("first.road_id").alias("first_road"),
        col("first.zone_name").alias("first_zone"),
        "ended_at",
        "n_cells",
        "n_roads",
        "n_zones",
    )


def co_congested_roads(readings: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs of roads in a zone that share at least ``min_shared`` congested quarter hours.

    ``similarity`` is the Jaccard index of their congested quarter hours. Candidates come from prefix
    filtering, which is exact: a qualifying pair still overlaps after dropping one road's
    ``min_shared - 1`` most widely congested quarter hours (its suffix). Roads that are never
    congested together, or only during city-wide gridlock, are therefore never compared. Prefix
    matches are counted during candidate generation, and only the suffix is looked up afterwards.
    """
    cells = materialize(find_congested_cells(readings))
    road_counts = cells.groupBy("zone_name", "quarter").agg(count("*").alias("crowd"))
    road_keys = ["zone_name", "road_id"]
    # Window partitions stay small: a road has at most 96 cells per day in a zone.
    road_window = Window.partitionBy(*road_keys)
    frequency_rank = F.row_number().over(road_window.orderBy(desc("crowd"), "quarter"))
    ranked = materialize(
        join_lookup(cells, road_counts, ["zone_name", "quarter"])
        .withColumns(
            {
                "slots": count("*").over(road_window),
                "in_prefix": frequency_rank >= min_shared,
            }
        )
        .filter(col("slots") >= min_shared)
    )

    pair_keys = ["zone_name", "road_a", "road_b", "slots_a", "slots_b"]
    candidates = (
        _pair_roads_by_quarter(ranked.filter("in_prefix"), ranked)
        .groupBy(*pair_keys)
        .count()
    )
    suffix_cells = ranked.filter("NOT in_prefix").select(*road_keys, "quarter")
    probes = join_lookup(
        candidates, suffix_cells.withColumnRenamed("road_id", "road_a"), pair_keys[:2]
    )
    cells_b = cells.withColumnRenamed("road_id", "road_b")
    suffix_matches = join_lookup(probes, cells_b, cells_b.columns, "semi").select(
        *pair_keys, lit(1)
    )
    pair_counts = (
        candidates.union(suffix_matches)
        .groupBy(*pair_keys)
        .agg(F.sum("count").alias("shared_slots"))
    )

    shared_slots = col("shared_slots")
    similarity = shared_slots / (col("slots_a") + col("slots_b") - shared_slots)
    return pair_counts.filter(shared_slots >= min_shared).withColumn(
        "similarity", similarity
    )


def _pair_roads_by_quarter(cells_a: DataFrame, cells_b: DataFrame) -> DataFrame:
    """Return one row per road pair and shared quarter hour, joining hot keys in bounded tiles."""
    tile_keys = ["zone_name", "quarter", "tile_a", "tile_b"]
    n_tiles = ceil(col("crowd") / _ROADS_PER_TILE)

    def prepare_join_side(cells: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = cells.withColumn(f"tile_{side}", pmod(xxhash64("road_id"), n_tiles))
        replicated = explode_range(
            salted, f"tile_{other_side}", lit(0).cast("bigint"), n_tiles - 1
        )
        # The join output is much larger than its input, so AQE must not coalesce these partitions.
        repartitioned = replicated.repartition(
            get_shuffle_partitions(cells.sparkSession), *tile_keys
        )
        renames = {"road_id": f"road_{side}", "slots": f"slots_{side}"}
        return repartitioned.select(*tile_keys, *renames).withColumnsRenamed(renames)

    return (
        prepare_join_side(cells_a, "a", "b")
        .join(prepare_join_side(cells_b, "b", "a"), tile_keys)
        .filter("road_a < road_b")
    )
