"""Compare distributed primitives with brute-force implementations on multi-partition data."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import ordered
from tallyhouse.plans.frames import skew_join, run_concurrently
from tallyhouse.plans.graphs import connected_components, find_nearest_sources
from tallyhouse.plans.key_ranges import build_key_range_filter, cluster_by_key
from tallyhouse.plans.pairs import count_cooccurrences, generate_tiled_pairs
from tallyhouse.plans.scratch import materialize, scratch_scope, shared_folder
from tallyhouse.plans.similarity import find_similar_pairs
from tallyhouse.session import JOB_SETTINGS
from tallyhouse.sources.filesystem import Location
from tests.support.tables import to_arrow_table, rows


@pytest.fixture
def frame(scattered):
    return lambda schema, records: scattered.createDataFrame(
        to_arrow_table(schema, records)
    )


@pytest.fixture(scope="module")
def readings():
    """Return sorted (key, turn, value) rows, skewed toward one hot key whose values are mostly null."""
    rng = Random(1)
    keys = sorted(rng.choices(["a", "b", "hot", "z"], [1, 1, 20, 1], k=300))
    values = [
        rng.randrange(9) if rng.random() < 0.02 or key < "c" else None for key in keys
    ]
    return list(zip(keys, range(300), values))


READINGS_SCHEMA = "key string, turn int, value int"


def test_global_row_numbers_are_contiguous(frame, readings):
    numbered_df = ordered.with_global_row_number(
        frame(READINGS_SCHEMA, readings), [F.desc("turn")], "position", first=2**40
    )
    assert rows(numbered_df, "turn", "position") == [
        (seq, 2**40 + 299 - seq) for seq in range(300)
    ]


def test_running_sums_carry_across_partitions(frame, readings):
    summed_df = ordered.with_running_sums(
        frame(READINGS_SCHEMA, readings), ["key"], ["turn"], so_far=F.col("turn")
    )
    groups = groupby(readings, key=lambda row: row[0])
    expected = [
        running_sum
        for _, group in groups
        for running_sum in accumulate(row[1] for row in group)
    ]
    assert rows(summed_df, "turn", "so_far") == list(enumerate(expected))


def test_previous_non_null_values_carry_across_partitions(frame, readings):
    result_df = ordered.with_previous_non_null(
        frame(READINGS_SCHEMA, readings), ["key"], ["turn"], before=F.col("value")
    )
    last_non_null, expected = {}, []
    for key, seq, value in readings:
        expected.append((seq, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    assert rows(result_df, "turn", "before") == expected


def test_only_large_groups_span_multiple_pages(frame, readings):
    paged_df = ordered.with_page_number(
        frame(READINGS_SCHEMA, readings), ["key"], ["turn"], 40, "page"
    )
    groups = groupby(readings, key=lambda row: row[0])
    expected = [
        (row[1], index // 40) for _, group in groups for index, row in enumerate(group)
    ]
    assert rows(paged_df, "turn", "page") == expected


def test_connected_components_of_long_chain_star_and_cycle(frame):
    chain = Random(3).sample(range(500), 500)
    star = range(1000, 1200)
    cycle = [2000, 2001, 2002]
    edges = [
        *zip(chain, chain[1:]),
        *[(1100, leaf) for leaf in star],
        *combinations(cycle, 2),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(frame("a int, b int", edges))):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [sorted(chain), list(star), cycle]


def test_nearest_sources_match_breadth_first_search(frame):
    rng = Random(4)
    edges = {(rng.randrange(80), rng.randrange(80)) for _ in range(130)}
    edges |= {(0, 100), (399, 5), (900, 901), (901, 900), (901, 902)} | {
        (node, node + 1) for node in range(100, 400)
    }
    sources = [0, 7, 41, 777]
    visited, frontier, hops = {}, {node: node for node in sources}, 0
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = sorted(
            ((frontier[a], b) for a, b in edges if a in frontier and b not in visited),
            reverse=True,
        )
        frontier, hops = {node: source for source, node in candidates}, hops + 1
    result_df = find_nearest_sources(
        frame("origin int, target int", edges),
        frame("node int", [(node,) for node in sources]),
    )
    assert rows(result_df) == sorted((node, *path) for node, path in visited.items())


def test_tiles_yield_each_pair_once(frame):
    members = [
        (group, member, size)
        for group, size in enumerate([1, 3, 30])
        for member in range(size)
    ]
    pairs_df = generate_tiled_pairs(
        frame("`group` int, member int, size int", members), tile_size=4
    )
    assert rows(pairs_df) == sorted(
        [*combinations(range(3), 2), *combinations(range(30), 2)]
    )


@pytest.mark.parametrize("at_least", [1, 3, 7])
def test_cooccurrence_counts_are_exact_for_large_groups(frame, at_least):
    rng = Random(5)
    groups = [
        sorted(rng.sample(range(25), size))
        for size in [25, 24, 20, 20, 15, 12, 9, 9] + [3, 4, 5] * 12
    ]
    counts = Counter(pair for group in groups for pair in combinations(group, 2))
    records = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    memberships_df = frame("`group` int, member int", records)
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= at_least
    )
    assert (
        expected
        and rows(count_cooccurrences(memberships_df, at_least, tile_size=5)) == expected
    )


def test_cooccurrences_avoid_pair_explosion_for_large_groups(spark):
    # Each of 100,000 members is in two very large groups and one group of two: 10^10 pairs if enumerated.
    groups = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))
    memberships_df = spark.range(100_000).select(
        F.explode(groups).alias("group"), F.col("id").alias("member")
    )
    assert count_cooccurrences(memberships_df, 3).count() == 50_000


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3), Fraction(2, 5)])
def test_similarity_join_matches_brute_force_jaccard(frame, threshold):
    rng = Random(6)
    token_sets = [set(rng.sample(range(12), rng.randrange(12))) for _ in range(120)]
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if x and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    items_df = frame(
        "id bigint, tokens array<bigint>", enumerate(map(list, token_sets))
    )
    assert rows(find_similar_pairs(items_df, threshold, bucket_size=6)) == expected


def test_similarity_join_avoids_pair_explosion_for_common_tokens(spark):
    # With 34 common and 6 unique tokens per set, all pairs fall just below the threshold except one near-duplicate.
    unique_tokens = F.sequence(F.col("id") * 6 + 100, F.col("id") * 6 + 105)
    items_df = spark.range(30_000).withColumn(
        "tokens", F.concat(F.sequence(F.lit(0), F.lit(33)), unique_tokens)
    )
    near_duplicate_df = items_df.filter("id = 7").select(
        F.lit(-1), F.slice("tokens", 1, 39)
    )
    assert rows(
        find_similar_pairs(items_df.union(near_duplicate_df), Fraction(4, 5))
    ) == [(-1, 7, 39 / 40)]


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_similarity_join_shuffle_scales_linearly_with_small_vocabulary(frame):
    def measure_shuffled_rows_per_set(num_sets):
        rng = Random(6)
        token_sets = [rng.sample(range(200), 20) for _ in range(num_sets)]
        items_df = frame(
            "id bigint, tokens array<bigint>",
            enumerate([*token_sets, token_sets[7][1:]]),
        )
        pairs_df = find_similar_pairs(items_df, Fraction(4, 5))
        assert pairs_df.collect() == [(7, num_sets, 19 / 20)]
        return (
            count_shuffled_rows(pairs_df._jdf.queryExecution().executedPlan())
            / num_sets
        )

    assert measure_shuffled_rows_per_set(10_000) <= 1.1 * measure_shuffled_rows_per_set(
        1_000
    )


def test_skew_join_splits_hot_key_when_joined_with_its_own_aggregate(spark):
    session = spark.newSession()
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in (JOB_SETTINGS | conf_overrides).items():
        session.conf.set(name, value)
    skewed_df = session.range(200_000).withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(1)
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.sum(F.col("id") + F.col("count"))
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    assert unscoped_df.count() == 3
    assert not any(Location(spark, path).exists() for path in scoped_df.inputFiles())


def test_key_range_filter_covers_all_non_null_batch_keys(frame):
    rng = Random(6)
    for keys in (
        [],
        [None],
        [-(2**63), 0, 2**63 - 1],
        [rng.getrandbits(64) - 2**63 for _ in range(3000)],
    ):
        batch_df = frame("id bigint", zip(keys))
        assert rows(batch_df.filter(build_key_range_filter(batch_df, "id"))) == rows(
            batch_df.dropna()
        )


def test_key_range_filter_bounds_scanned_rows_regardless_of_history_size(spark):
    def count_scanned_rows(num_rows):
        batch_df = spark.range(num_rows - 500, num_rows).union(spark.range(7, 8))
        matched_df = materialize(cluster_by_key(spark.range(num_rows), "id")).filter(
            build_key_range_filter(batch_df, "id")
        )
        assert len(matched_df.collect()) == 501
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert max(count_scanned_rows(200_000), count_scanned_rows(2_000_000)) <= 60_000
