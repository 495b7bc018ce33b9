import random

import numpy as np
import pytest
import xxhash

from roamlens.llm import golay, simhash
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    ascii_lower,
    documents,
    prose,
    make_rows_with_edge_cases,
    split_words,
)

ALL_BITS = (1 << 64) - 1


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_within_hamming_distance(left, right, distance):
    return ((left ^ right) & ALL_BITS).bit_count() <= distance


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def cluster_by_brute_force(fingerprints, distance):
    return groups(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if is_within_hamming_distance(a, b, distance)
        ],
    )


@pytest.fixture(scope="module")
def rows():
    original = prose(1, 1500)
    near_duplicates = [
        original.replace(word, "CHANGED", 1) for word in original.split()[:12]
    ]
    unrelated_texts = [prose(seed) for seed in range(2, 12)]
    return make_rows_with_edge_cases(
        [
            *near_duplicates,
            original,
            original.upper(),
            "w " * 70_000 + "x",
            *unrelated_texts,
        ]
    )


def test_golay_code_is_perfect_with_at_most_six_nearby_codewords_per_word():
    table = golay.error_table()
    assert np.bincount(np.bitwise_count(table[:, 0])).tolist() == [1, 23, 253, 1771]
    assert set((table >= 0).sum(axis=1)) == {1, 6}


@pytest.mark.parametrize("distance, max_compared", [(2, 512), (2, 2), (3, 512), (1, 1)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, max_compared
):
    monkeypatch.setattr(simhash, "MAX_COMPARED", max_compared)
    rng, values = random.Random(distance), set()
    for cluster_size in [2] * 300 + [150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 2)))
            )
    fingerprints = np.array(list(values), np.uint64).view(np.int64).tolist()

    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = simhash.links(fingerprints_df, distance).collect()

    assert all(is_within_hamming_distance(src, dst, distance) for src, dst in edges)
    assert groups(fingerprints, edges) == cluster_by_brute_force(fingerprints, distance)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spark, rows
):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group_by_fingerprint = cluster_by_brute_force({fp for _, fp in fingerprints}, 2)
    min_doc_ids = {
        fp: min(
            doc_id
            for doc_id, other_fp in fingerprints
            if other_fp in group and doc_id is not None
        )
        for fp, group in group_by_fingerprint.items()
    }
    assert max(map(len, group_by_fingerprint.values())) > 1
    docs_df = documents(spark, rows)

    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    actual_unsigned = [(doc_id, fp & ALL_BITS, group) for doc_id, fp, group in actual]
    assert_rows_equal(
        actual_unsigned, [(doc_id, fp, min_doc_ids[fp]) for doc_id, fp in fingerprints]
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        {row for row in docs_df.collect() if row.doc_id in min_doc_ids.values()},
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
