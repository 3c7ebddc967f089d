"""The building blocks, against plain Python, with whole keys and with keys in pieces."""

import itertools
import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from roadpulse.operators.generic import ordering
from roadpulse.operators.generic.components import connected_components
from roadpulse.operators.generic.grouping import (
    ROWS_PER_TASK_SETTING,
    Grouping,
    split_into_chunks,
    drop_duplicate_rows,
    find_hot_keys,
    repartition_by_chunk,
    apply_per_key,
)
from roadpulse.operators.generic.keyed import (
    broadcast_if_small,
    explode_range,
    join_lookup,
)
from roadpulse.operators.generic.percentiles import (
    compute_exact_percentiles,
    with_percentiles,
)
from roadpulse.operators.generic.runs import Runs
from tests.building import at, settings, as_utc
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def sequences():
    """Return ordered values for one large key, two small keys and the null key."""
    rng = Random(3)
    sizes = {"large": 300, "small": 9, "single": 1, None: 40}
    return {
        key: rng.choices([1, 2, 7], [20, 2, 1], k=size) for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, sequences):
    records = [
        (key, position, as_utc(at(seconds=position // 50 * 60)), value)
        for key, values in sequences.items()
        for position, value in enumerate(values)
    ]
    Random(4).shuffle(records)
    return spark.createDataFrame(
        records, "key string, position int, time timestamp, value int"
    )


@pytest.fixture(params=[False, True], ids=["whole keys", "keys in pieces"])
def grouping(request, in_pieces):
    return Grouping(("key",), in_pieces=request.param)


def create_skewed_df(spark, n_rows=90_000):
    """Create a DataFrame where a third of the rows share key -1 and the rest have unique keys."""
    return spark.range(n_rows).withColumn("key", expr("if(id % 3 = 0, -1, id)"))


def test_scans_match_python_reference(rows, sequences, grouping):
    value = col("value")
    scanned_df = ordering.scan(
        rows,
        grouping,
        ["position"],
        n_before=ordering.rows_before(),
        sum_before=ordering.sum_before(value),
        max_before=ordering.max_before(value),
        total=ordering.key_total(value),
        following=ordering.next_value(col("position")),
    )
    expected = [
        (
            key,
            i,
            i,
            sum(values[:i]),
            max(values[:i], default=None),
            sum(values),
            next_position,
        )
        for key, values in sequences.items()
        for i, next_position in enumerate([*range(1, len(values)), None])
    ]
    assert_same_rows(scanned_df.drop("time", "value"), expected)


@pytest.mark.parametrize(
    ("max_gap", "min_rows"), [(None, 1), (timedelta(seconds=59), 4)]
)
def test_runs_match_itertools_groupby(rows, sequences, grouping, max_gap, min_rows):
    order_by = ["time", "position"]
    deduplicated_df = drop_duplicate_rows(rows.union(rows), grouping, order_by)
    runs_df = Runs(order_by, ["value"], max_gap, min_rows).find(
        deduplicated_df, grouping
    )

    expected = []
    for key, values in sequences.items():
        states = [(value, i // 50 if max_gap else 0) for i, value in enumerate(values)]
        for (value, _), run in itertools.groupby(
            range(len(values)), states.__getitem__
        ):
            positions = list(run)
            if len(positions) >= min_rows:
                expected.append((key, value, positions[0], len(positions)))
    assert_same_rows(runs_df.select("key", "value", "position", "n_rows"), expected)


def test_run_can_span_multiple_chunks(rows, sequences, grouping):
    runs_df = Runs(["time", "position"], state=[], highest=["value"]).find(
        rows, grouping
    )
    expected = [(key, len(values), max(values)) for key, values in sequences.items()]
    assert_same_rows(runs_df.select("key", "n_rows", "value"), expected)


def test_computes_min_and_max_per_run_without_hash_aggregate(spark, grouping, capsys):
    state_values = [
        (0.0, 9),
        (-0.0, None),
        (-0.0, 1),
        (2.0, None),
        (3.0, None),
        (3.0, 5),
        (3.0, 4),
    ]
    df = spark.createDataFrame(
        [
            ("k", as_utc(at(seconds=n)), state, value, value)
            for n, (state, value) in enumerate(state_values)
        ],
        "key string, time timestamp, state double, low int, high int",
    )
    runs_df = Runs(["time"], ["state"], lowest=["low"], highest=["high"]).find(
        df, grouping
    )
    assert_same_rows(
        runs_df.select(col("state").cast("string"), "n_rows", "low", "high"),
        [("0.0", 3, 1, 9), ("2.0", 1, None, None), ("3.0", 3, 4, 5)],
    )
    runs_df.explain()
    assert "HashAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows, capsys):
    def add_row_numbers(df, grouping):
        return ordering.scan(df, grouping, ["id"], n_earlier=ordering.rows_before())

    df = spark.range(n_rows).withColumn("key", expr("id div 4"))
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        numbered_df = apply_per_key(df, ["key"], add_row_numbers).filter(
            "n_earlier = id % 4"
        )
    partition_sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 1500
    numbered_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_percentiles_use_nearest_rank_per_group(rows, sequences, grouping):
    percentiles = {"low": 5, "median": 50, "high": 95, "top": 100}
    expected = [
        (
            key,
            len(values),
            *[math.ceil(len(values) * p / 100) - 1 for p in percentiles.values()],
        )
        for key, values in sequences.items()
    ]
    assert_same_rows(
        compute_exact_percentiles(rows, ["key"], "position", **percentiles), expected
    )
    enriched_df = with_percentiles(rows, grouping, "position", **percentiles)
    assert enriched_df.count() == rows.count()
    assert_same_rows(
        enriched_df.select("key", "n_values", *percentiles).distinct(), expected
    )


def test_splits_only_hot_keys_and_balances_partitions(spark):
    def count_rows_per_partition(df, grouping):
        if grouping.in_pieces:
            df = repartition_by_chunk(split_into_chunks(df, grouping, ["id"]))
        else:
            df = df.repartition("key")
        return df.groupBy(lit(grouping.in_pieces), spark_partition_id()).count()

    skewed_df = create_skewed_df(spark)
    assert find_hot_keys(skewed_df, ["id"]) is None
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = apply_per_key(
            skewed_df,
            ["key"],
            lambda *args: count_rows_per_partition(*args).toDF("cut", "task", "n"),
        )
        partition_sizes = [(row.cut, row.n) for row in counts_df.collect()]
    assert sum(size for _, size in partition_sizes) == 90_000
    assert (
        30_000
        <= sum(size for is_chunked, size in partition_sizes if is_chunked)
        < 33_000
    )
    assert max(size for _, size in partition_sizes) < 9_000


def test_join_lookup_supports_aqe_skew_join(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        skewed_df = create_skewed_df(spark)
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == skewed_df.count()
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(1000, True), (10, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, capsys, max_bytes, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join_lookup(
            spark.range(9), broadcast_if_small(spark.range(5), max_bytes), ["id"]
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_explode_range_handles_empty_and_long_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(5, 4), (7, 7), (-3, 9000), (None, 2)], "low long, high long"
    )
    exploded_df = explode_range(ranges_df, "n", col("low"), col("high")).select(
        "low", "n"
    )
    assert_same_rows(exploded_df, [(7, 7), *[(-3, n) for n in range(-3, 9001)]])


def test_connected_components_of_chain_star_cycle_and_isolated_node(spark):
    groups = [range(300), range(1000, 1100), range(2000, 2005), [3000]]
    edges = [
        *itertools.pairwise(groups[0]),
        *[(leaf, 1050) for leaf in groups[1]],
        *itertools.pairwise([*groups[2], 2000]),
        (3000, 3000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == [list(group) for group in groups]


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(200_000).selectExpr("id AS node", "id + 1 AS other")
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert_same_rows(component_sizes_df.select("count"), [(200_001,)])
