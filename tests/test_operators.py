"""Test the generic operators against brute-force implementations on generated input."""

import random
import string
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    md5,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from registry_lake.network.names import find_spelling_variants
from registry_lake.operators import bloom, edits, paths
from registry_lake.operators.components import connected_components
from registry_lake.operators.dedup import first_per_key
from registry_lake.operators.medians import lower_medians
from registry_lake.operators.near_texts import find_near_pairs
from registry_lake.operators.numbering import Numbering
from registry_lake.operators.overlap import find_overlapping_sets
from registry_lake.operators.pagerank import pagerank
from registry_lake.operators.similar_texts import find_similar_pairs
from registry_lake.operators.skew import hot_keys, pair_join, salted_join
from registry_lake.schemas import PARTNER_IDENTITY
from registry_lake.storage.scratch import Scratch
from tests.helpers import to_multiset


@pytest.fixture
def saves(monkeypatch):
    """Record the intermediate results written to scratch storage. Each iteration writes one."""
    saved_dfs = []
    original_save = Scratch.save
    original_split = Scratch.split
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, df: saved_dfs.append(df) or original_save(scratch, df),
    )
    monkeypatch.setattr(
        Scratch,
        "split",
        lambda scratch, df, by: saved_dfs.append(df) or original_split(scratch, df, by),
    )
    return saved_dfs


@pytest.fixture(params=[1, 2, 3])
def links(request):
    """Return the (node, upstream) edges of a random graph that includes a chain, cycles, a ladder and a hub."""
    rng = random.Random(request.param)
    nodes = [f"{i:03d}" for i in rng.sample(range(1000), 150)]
    edges = {
        (rng.choice(nodes), rng.choice(nodes[:90])) for _ in range(45 * request.param)
    }
    edges |= {
        *pairwise(nodes[85:120]),
        (nodes[110], nodes[100]),
        (nodes[117], nodes[115]),
    }
    edges |= {
        *pairwise(nodes[119:130]),
        *zip(nodes[119:128], nodes[121:130], strict=True),
    }
    edges |= {(node, nodes[0]) for node in nodes[130:]} | {
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
    }
    return sorted(edge for edge in edges if edge[0] != edge[1])


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "node string, upstream string")


def compute_shortest_distances(edges, origin):
    distances, frontier = {origin: 0}, {origin}
    while frontier := {
        node
        for node, upstream in edges
        if upstream in frontier and node not in distances
    }:
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


def test_connected_components(spark, links):
    undirected_edges = links + [edge[::-1] for edge in links]
    component_by_node = {
        node: min(compute_shortest_distances(undirected_edges, node))
        for node in get_nodes(links)
    }
    result_df = connected_components(create_edges_df(spark, [*links, ("lone", "lone")]))
    assert to_multiset(result_df) == to_multiset(
        item for item in component_by_node.items() if item[0] != item[1]
    )


def test_converged_components_are_not_rewritten(spark, monkeypatch):
    rng = random.Random(1)
    rows_written = []
    original_split = Scratch.split
    nodes = [f"{i:04d}" for i in rng.sample(range(10_000), 10_000)]
    chains = [
        nodes[:500],
        *(nodes[start : start + rng.randint(2, 20)] for start in range(500, 1000, 20)),
    ]
    chains += [nodes[start : start + 2] for start in range(1000, 10_000, 2)]

    def count_and_split(scratch, df, label):
        parts = original_split(scratch, df, label)
        rows_written.append(sum(part.count() for part in parts.values()))
        return parts

    monkeypatch.setattr(Scratch, "split", count_and_split)
    result_df = connected_components(
        create_edges_df(spark, [edge for chain in chains for edge in pairwise(chain)])
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )
    assert len(rows_written) > 6 and max(rows_written[3:]) < 1000


def test_shortest_paths_and_nearest_origin(spark, links):
    origins = get_nodes(links)[::9]
    expected_paths = [
        (node, origin, distance)
        for origin in origins
        for node, distance in compute_shortest_distances(links, origin).items()
    ]
    expected_nearest = {
        row[0]: row
        for row in sorted(
            expected_paths, key=lambda row: (row[2], row[1]), reverse=True
        )
    }
    args = create_edges_df(spark, links), spark.createDataFrame(origins, "string")
    assert to_multiset(paths.shortest_paths(*args)) == to_multiset(expected_paths)
    assert to_multiset(paths.nearest_origin(*args)) == to_multiset(
        expected_nearest.values()
    )


def test_strongly_connected_components(spark, links):
    reachable = {
        node: compute_shortest_distances(links, node) for node in get_nodes(links)
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert to_multiset(
        paths.strongly_connected_components(create_edges_df(spark, links))
    ) == to_multiset(expected)


def test_pagerank(spark, links):
    nodes = get_nodes(links)
    targets = {
        node: [target for source, target in links if source == node] or nodes
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(12):
        contributions = defaultdict(float)
        for node, score in scores.items():
            for target in targets[node]:
                contributions[target] += score / len(targets[node])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    result_df = pagerank(create_edges_df(spark, links).toDF("node", "target"), 12, 0.85)
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-10)


def test_long_chains_converge_in_few_iterations(spark, saves):
    nodes = [f"{i:04d}" for i in random.Random(1).sample(range(3000), 3000)]
    chain_df = create_edges_df(spark, list(pairwise(nodes)))
    paths_df = paths.shortest_paths(
        chain_df, spark.createDataFrame(nodes[-1:], "string")
    )
    assert to_multiset(paths_df) == to_multiset(
        (node, nodes[-1], distance) for distance, node in enumerate(reversed(nodes))
    )
    assert len(saves) <= 15
    assert to_multiset(connected_components(chain_df).select("component")) == {
        ("0000",): 2999
    }
    assert len(saves) <= 30
    cycle_df = create_edges_df(spark, list(pairwise([*nodes, nodes[1000]])))
    assert to_multiset(
        paths.strongly_connected_components(cycle_df).select("component", "size")
    ) == {(min(nodes[1000:]), 2000): 2000}
    assert len(saves) <= 65


def test_deep_branching_graphs_converge_in_few_iterations(spark, saves):
    ladder_edges = [
        (f"{level + 1}{lower}", f"{level}{upper}")
        for level in range(1000)
        for lower in "ab"
        for upper in "ab"
    ]
    nearest_df = paths.nearest_origin(
        create_edges_df(spark, ladder_edges),
        spark.createDataFrame(["0a", "0b"], "string"),
    )
    expected = [
        (f"{level}{side}", "0a", level) for level in range(1, 1001) for side in "ab"
    ]
    assert to_multiset(nearest_df.filter("distance > 0")) == to_multiset(expected)
    assert len(saves) <= 22
    forward_edges = list(pairwise(f"{i:03d}" for i in range(300)))
    bidirectional_df = create_edges_df(
        spark, forward_edges + [edge[::-1] for edge in forward_edges]
    )
    assert to_multiset(
        paths.strongly_connected_components(bidirectional_df).select(
            "component", "size"
        )
    ) == {("000", 300): 300}
    assert len(saves) <= 50


def test_large_shallow_subgraph_adds_no_iterations_and_is_not_rewritten(
    spark, monkeypatch
):
    ladder_edges = [
        (f"{level + 1}{lower}", f"{level}{upper}")
        for level in range(50)
        for lower in "ab"
        for upper in "ab"
    ]
    rows_written, original_split = [], Scratch.split

    def count_and_split(scratch, df, label):
        parts = original_split(scratch, df, label)
        rows_written.append(sum(part.count() for part in parts.values()))
        return parts

    def count_iterations(num_pairs):
        rows_written.clear()
        pairs_df = spark.range(num_pairs).selectExpr(
            "concat('owned ', id)", "concat('owner ', id)"
        )
        origins_df = spark.createDataFrame(["0a"], "string").union(
            pairs_df.select(pairs_df[1])
        )
        assert (
            paths.shortest_paths(
                create_edges_df(spark, ladder_edges).union(pairs_df), origins_df
            ).count()
            == 101 + 2 * num_pairs
        )
        return len(rows_written)

    monkeypatch.setattr(Scratch, "split", count_and_split)
    assert count_iterations(0) == count_iterations(600_000) < 16
    assert max(rows_written[2:]) < 400


def test_shortest_paths_through_hub_with_many_origins(spark, as_if_large):
    edges = [("hub", f"top {i}") for i in range(40)] + [
        (f"leaf {i}", "hub") for i in range(40)
    ]
    origins = [upstream for _, upstream in edges[:40]]
    expected = [
        (node, origin, distance)
        for origin in origins
        for node, distance in compute_shortest_distances(edges, origin).items()
    ]
    assert to_multiset(
        paths.shortest_paths(
            create_edges_df(spark, edges), spark.createDataFrame(origins, "string")
        )
    ) == to_multiset(expected)


def test_overlapping_sets(spark):
    rng = random.Random(1)
    sets = {
        f"set {i}": {int(rng.paretovariate(0.5)) for _ in range(i % 7 + 1)}
        for i in range(120)
    }
    members_df = spark.createDataFrame(
        [(name, str(item)) for name in sets for item in sets[name]], ["name", "item"]
    )
    overlaps = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    assert to_multiset(
        find_overlapping_sets(members_df, "name", ["item"])
    ) == to_multiset(row for row in overlaps if row[4] >= 2)


def test_item_shared_by_all_sets_generates_no_candidate_pairs(spark):
    members_df = spark.range(300_000).select(
        "id", explode(array(lit(-1), floor(col("id") / 2))).alias("item")
    )
    assert find_overlapping_sets(members_df, "id", ["item"]).count() == 150_000


def test_refining_oversized_buckets_preserves_similar_pairs(spark):
    rng = random.Random(1)
    names = {
        "CONDOMINIODOEDIFICIO" + "".join(rng.choices("ABCDEFG", k=rng.randint(1, 9)))
        for _ in range(500)
    }
    texts_df = spark.createDataFrame(sorted(names), "string").toDF("text")
    direct_pairs, refined_pairs = (
        to_multiset(find_similar_pairs(texts_df, len(names), 0.8, bucket_size))
        for bucket_size in (1000, 1)
    )
    assert refined_pairs == direct_pairs and len(direct_pairs) > 1000


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("bucket_size", [2, 20, 1000])
def test_near_pairs(spark, bucket_size):
    rng = random.Random(1)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "A", "é", "\U0001f600"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_texts = ["", "AB", "ABéAB", "MARIA JOSE LUZ", "MARIA JOSE CRUZ"]
    texts = [(i % 2, i, add_typos(rng.choice(base_texts))) for i in range(300)]
    pairs = [
        (a[0], a[1], b[1], edit_distance(a[2], b[2]))
        for a, b in combinations(texts, 2)
        if a[0] == b[0]
    ]
    result_df = find_near_pairs(
        spark.createDataFrame(texts, "group int, id int, text string"), bucket_size
    )
    assert to_multiset(result_df) == to_multiset(pair for pair in pairs if pair[3] <= 2)


@given(st.text("ab\U0001f600", max_size=9), st.text("ab\U0001f600", max_size=9))
def test_bounded_edit_distance_matches_reference(first, second):
    assert edits.distance(first, second, 2) == min(edit_distance(first, second), 3)


@pytest.mark.parametrize("length", [60, 2000])
def test_spelling_variants_avoid_bucket_row_explosion(spark, monkeypatch, length):
    rng = random.Random(length)
    bucket_row_counts = []
    original_save = Scratch.save
    name = "".join(rng.choices(string.ascii_uppercase, k=length))
    typos = [(rng.randrange(length), chr(0x4E00 + i)) for i in range(1000)]
    variants = {
        "1": [
            "".join(rng.choice([letter, letter.lower()]) for letter in name)
            for _ in range(101)
        ],
        "2": [
            "".join(rng.choice([letter, letter.lower()]) for letter in name)
            for _ in range(1000)
        ],
        "3": [name[:pos] + typo + name[pos + 1 :] for pos, typo in typos],
    }

    def count_and_save(scratch, df):
        saved_df = original_save(scratch, df)
        bucket_row_counts.extend(
            [saved_df.count()] if "bucket" in saved_df.columns else []
        )
        return saved_df

    monkeypatch.setattr(Scratch, "save", count_and_save)
    partners_df = spark.createDataFrame(
        [(key, variant) for key in variants for variant in variants[key]],
        list(PARTNER_IDENTITY),
    )
    grouped_pairs = find_spelling_variants(partners_df).groupBy(
        "documento_socio", "distance"
    )
    counts_df = grouped_pairs.agg(
        count("*"), count_distinct(xxhash64("name_a", "name_b"))
    )
    same_position_count = sum(
        first[0] == second[0] for first, second in combinations(typos, 2)
    )
    expected = [
        ("1", 0, 5050),
        ("2", 0, 499_500),
        ("3", 1, same_position_count),
        ("3", 2, 499_500 - same_position_count),
    ]
    assert to_multiset(counts_df) == to_multiset((*row, row[2]) for row in expected)
    assert sum(bucket_row_counts) < 20_000


def test_long_common_prefix_avoids_all_pairs_comparison(spark):
    suffix = substring(md5((col("id") % 59_999).cast("string")), 1, 16)
    texts_df = spark.range(60_000).withColumns(
        {"group": lit(1), "text": concat(lit("MARIA " * 20), suffix)}
    )
    assert find_near_pairs(texts_df).collect() == [(1, 0, 59_999, 0)]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows share one key and a few have a null key."""
    key = when(col("id") < 2000, 0).when(col("id") < 3990, col("id"))
    return spark.range(4000).withColumn("key", key)


def get_largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large, lopsided, how
):
    lookup_df = spark.range(0, 4000, 3).toDF("key").withColumn("value", col("key") + 1)
    joined_df = salted_join(lopsided, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(lopsided.join(lookup_df, "key", how))
    assert get_largest_partition_fraction(joined_df) < 0.3


def test_pair_join_distributes_hot_key_across_partitions(lopsided):
    pairs_df = pair_join(lopsided, lopsided.toDF("other", "key"), ["key"])
    assert pairs_df.count() == 2000**2 + 1990
    assert get_largest_partition_fraction(pairs_df) < 0.3


def test_only_frequent_keys_are_hot(spark):
    df = spark.range(900_000).select(greatest("id", lit(300_000)).alias("key"))
    assert [keys_df.count() for keys_df in hot_keys(df, ["key"])] == [1]


@pytest.mark.parametrize("broadcast_rows", [50, 100_000])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("registry_lake.operators.skew.BROADCAST_ROWS", broadcast_rows)
    df = spark.range(600 * 60).withColumn("key", col("id") % 600)
    joined_df = salted_join(df, spark.range(600).toDF("key"), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    joined_rows = joined_df.collect()
    assert sorted(row.id for row in joined_rows) == list(range(600 * 60))
    tasks_per_key = Counter(
        key for key, _ in {(row.key, row.task) for row in joined_rows}
    )
    assert len(tasks_per_key) == 600 and min(tasks_per_key.values()) > 2


def test_numbering_splits_large_group_into_sorted_runs(as_if_large, lopsided):
    numbering = Numbering.sorted_by(lopsided.dropna().repartition(5), ["key"], ["id"])
    assert numbering.runs.filter("key = 0").count() >= 4
    expected = [(i, i + 1, 2000) if i < 2000 else (i, 1, 1) for i in range(3990)]
    assert to_multiset(
        numbering.numbered().select("id", "row_no", "group_size")
    ) == to_multiset(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_first_per_key_is_independent_of_partitioning(lopsided, partitions):
    deduplicated_df = first_per_key(lopsided.repartition(partitions), ["key"], ["id"])
    assert sorted(row.id for row in deduplicated_df.collect()) == [
        0,
        *range(2000, 3991),
    ]


def test_lower_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.randrange(10**9) for _ in range(60_000)],
        "ties": [rng.choice([5, 5, 7, 9]) for _ in range(1001)],
        "beyond doubles": [10**19 + rng.randrange(100) for _ in range(10)],
        "two": [1, 2],
        "one": [3],
    }
    rows = [
        (name, Decimal(cents) / 100)
        for name, values in groups.items()
        for cents in values
    ]
    result_df = lower_medians(
        spark.createDataFrame(rows, "name string, amount decimal(20,2)"),
        ["name"],
        "amount",
    )
    medians = {
        name: Decimal(sorted(values)[(len(values) - 1) // 2]) / 100
        for name, values in groups.items()
    }
    assert to_multiset(result_df) == to_multiset(
        (name, len(groups[name]), median) for name, median in medians.items()
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    keys_df = spark.range(200_000).select(
        lit("one company").alias("cnpj"), col("id").cast("string")
    )
    filter_df = bloom.build_bloom_filter(
        keys_df.filter("int(id) < 100000"), keys_df.columns
    )
    positives_df = bloom.probe_bloom_filter(keys_df, filter_df).filter("maybe_known")
    assert positives_df.filter("int(id) < 100000").count() == 100_000
    assert positives_df.count() < 100_500
    assert filter_df.count() * 72 < 2.5 * 100_000
