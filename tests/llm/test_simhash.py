"""SimHash connected components match a brute-force pairwise comparison of fingerprints."""

import random

import pytest
import xxhash

from auditlake.llm import plans, simhash
from auditlake.operators.components import connected_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    collect_tuples,
    split_words,
)
from tests.support import records


def to_signed_int64(unsigned):
    return unsigned - (unsigned >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {value: {value} for value in fingerprints}
    for left in components:
        for right in components:
            if (
                (left ^ right) % 2**64
            ).bit_count() <= max_distance and right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_flags(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = reference_components(fingerprints, 2)
    for row, fingerprint in zip(rows, fingerprints):
        doc_ids = [
            r[0]
            for r, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        yield row[0], fingerprint, min(
            (n for n in doc_ids if n is not None), default=None
        )


@pytest.mark.parametrize(
    "distance, crowd", [(2, 128), (2, 3), (0, 128), (1, 0), (3, 2), (4, 12)]
)
def test_components_match_brute_force_across_distances_and_bucket_sizes(
    spark, distance, crowd
):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(250):
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(24, 40), range(32)]), rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    actual = dict(
        connected_components(simhash.link_fingerprints(df, distance, crowd)).collect()
    )
    expected = {
        value: min(component)
        for value, component in reference_components(fingerprints, distance).items()
    }
    assert {value: actual.get(value, value) for value in fingerprints} == expected


def test_marks_edge_case_rows_and_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (30, text + " end"),
        (31, text.upper().replace("É", "é")),
        (32, "two words"),
    ]
    docs = make_corpus(spark, rows)
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_flags(rows)
    ]
    assert collect_tuples(simhash.mark_near_duplicates(docs)) == sort_rows(expected)
    deduplicated = simhash.drop_near_copies(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [1, 3, 6, 7, 7, None, -(2**63), 2**63 - 1, 8, 30, 32]
    assert collect_tuples(deduplicated, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_produces_no_components(spark):
    assert simhash.mark_near_duplicates(make_corpus(spark, [])).count() == 0


def test_plan_matches_brute_force(spark, sample_dir):
    docs = records(plans.read_table(spark, sample_dir, "documents"))
    reference_rows = reference_duplicate_flags(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert collect_tuples(plans.near_copies(spark, sample_dir)) == sort_rows(expected)


def test_linking_does_not_broadcast_fingerprint_tables(spark, broadcasts):
    marked = simhash.mark_near_duplicates(
        make_corpus(spark, [generate_text(n % 50) for n in range(60)])
    )
    assert collect_tuples(marked, "doc_id", "component_id") == sort_rows(
        (n, n % 50) for n in range(60)
    )
    assert not [
        columns
        for columns in broadcasts
        if columns & {"wildcard", "fingerprint", "other"}
    ]
