"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
from unittest.mock import patch

import pytest

from tallylake.llm import queries, simhash
from tallylake.llm.simhash import group_fingerprints, find_near_duplicate_groups
from tests.llm import brute_force
from tests.samples import create_df


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 512), (4, 3), (0, 512), (7, 20)]
)
def test_groups_match_brute_force_regardless_of_tile_size(
    spark, max_distance, tile_size
):
    rng = random.Random(max_distance)
    hashes = [rng.getrandbits(64) for _ in range(10)] + [
        rng.getrandbits(24) for _ in range(80)
    ]
    for _ in range(300):
        # Flipping one bit in each of several bytes is the worst case for the count filter.
        byte_idxs = rng.sample(
            range(8), rng.choice([1, max_distance, max_distance + 1])
        )
        hashes.append(
            rng.choice(hashes) ^ sum(1 << (8 * i + rng.randrange(8)) for i in byte_idxs)
        )
    rng.shuffle(hashes)
    fingerprints = {i: value - (value >> 63 << 64) for i, value in enumerate(hashes)}
    df = create_df(spark, "id long, fingerprint long", fingerprints.items())
    groups_df = group_fingerprints(df, max_distance, tile_size).select(
        "id", "component_id"
    )
    assert dict(groups_df.collect()) == brute_force.connected_components(
        fingerprints, max_distance
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    rng = random.Random(3)
    noisy_bits = rng.sample(range(63), 16)
    cluster = [sum(1 << bit for bit in rng.sample(noisy_bits, 4)) for _ in range(1_200)]
    # Each outlier is linked to at most one distinct fingerprint in the cluster.
    stable_bits = sorted(set(range(63)) - set(noisy_bits))
    outliers = [
        cluster[i] ^ sum(1 << bit for bit in rng.sample(stable_bits, 4 + i % 2))
        for i in range(20)
    ]
    fingerprints = dict(enumerate(cluster + outliers))
    df = create_df(spark, "id long, fingerprint long", fingerprints.items())
    with patch.object(simhash, "_merge_nodes", wraps=simhash._merge_nodes) as merge_spy:
        groups_df = group_fingerprints(df, 4, tile_size=8).select("id", "component_id")
    assert dict(groups_df.collect()) == brute_force.connected_components(
        fingerprints, 4
    )
    num_index_entries = 35 * len(set(fingerprints.values()))
    assert (
        sum(call.args[1].count() for call in merge_spy.call_args_list)
        < 3 * num_index_entries
    )


def test_fingerprint_covers_text_spanning_multiple_shingle_batches(documents):
    text = "a b c d " * 20_000 + "e f g h " * 25_000
    (row,) = find_near_duplicate_groups(documents((1, text, "a"))).collect()
    assert row.fingerprint % 2**64 == brute_force.simhash(text)
