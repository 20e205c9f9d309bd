"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from clickloom.llm.components import connected_components
from clickloom.llm.queries import simhash_groups
from clickloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from clickloom.runtime import scratch_tables
from tests.llm.corpora import (
    create_documents_df,
    create_partitioned_df,
    preserves_input_columns,
    make_edge_case_rows,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(2, 256), (2, 8), (3, 8), (1, 2), (0, 256)]
)
def test_finds_all_hamming_pairs_even_in_oversized_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(3)] + [0]
    bit_flips = (
        rng.sample(rng.choice([range(64), range(9)]), rng.randint(0, 3))
        for _ in range(400)
    )
    fingerprints = {
        rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints_df = create_partitioned_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint bigint",
    )
    with scratch_tables(spark, "test") as store:
        pairs_df = find_hamming_pairs(fingerprints_df, max_distance, store, max_bucket)
        assert "NestedLoop" not in get_physical_plan(
            pairs_df
        ) and "Cartesian" not in get_physical_plan(pairs_df)
        actual = {
            frozenset(value % 2**64 for value in pair) for pair in pairs_df.collect()
        }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, leaf) for leaf in range(1001, 1050)]
        + [(-1, -2)] * 2
    )
    with scratch_tables(spark, "test") as store:
        component_ids = dict(
            connected_components(
                create_partitioned_df(spark, edges, "a bigint, b bigint"), store
            ).collect()
        )
    expected = partition({node for edge in edges for node in edge}, edges)
    assert {
        node: {
            other
            for other in component_ids
            if component_ids[other] == component_ids[node]
        }
        for node in component_ids
    } == expected


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "fingerprint"
        )
    ).collect()
    component_ids = [900, 900, 900, 903, 904, 905, 906, 906, 907, 907, None, 900]
    expected = [
        (doc_id, compute_reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(make_edge_case_rows(), component_ids)
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            make_edge_case_rows()
            + [(5, "A b\tc d"), (4, "a B c  d"), (None, "a b c d")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert sorted((row.doc_id for row in rows), key=str) == [
        4,
        900,
        903,
        904,
        905,
        906,
        907,
        907,
        None,
    ]
    assert deduplicated_df.columns == docs_df.columns and preserves_input_columns(rows)
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_simhash_groups_match_brute_force(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in read_sample_rows(medium_dir, "documents")
    }
    components = partition(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(components[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(map(tuple, simhash_groups(spark, medium_dir).collect())) == sorted(
        expected
    )
