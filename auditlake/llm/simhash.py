"""Near-duplicate detection using SimHash and deletion-variant signatures.

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment
that differs in at most one bit. Each distinct segment value is indexed once per bit, with that bit
as a wildcard. An equi-join on these variants finds values that are one bit apart. Fingerprints with
equal or neighbouring segment values form candidate pairs, which are verified by full distance.

Fingerprints are deduplicated before the search. Hot buckets, where many fingerprints share a
segment value, use an exact method with no pairwise comparisons, so skew never causes missed links.

Null text is treated as empty. Text with no words has fingerprint zero and is linked like any
other. A null `doc_id` sorts last. Repeated input rows each produce an output row and count as
duplicates. Empty input produces an empty result.
"""

from __future__ import annotations

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from auditlake.llm.documents import document_identity, deduplicate_by_group, clean_text
from auditlake.operators.components import connected_components
from auditlake.operators.joins import join_lookup
from auditlake.session import stage

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

MAX_BUCKET_SIZE = 128
"""A segment value shared by more fingerprints than this is a hot bucket. Results are unaffected."""

_SHINGLE_BATCH_SIZE = 2**15


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, a bigint `fingerprint` and `component_id` for each row of `docs`.

    `component_id` is the smallest id reachable over edges of Hamming distance <= `max_distance`.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    marked = join_lookup(members, component_ids, ["group"], "inner")
    return marked.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the first document of each connected component unchanged."""
    return deduplicate_by_group(
        docs, _assign_components(docs, shingle_words, max_distance)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null `text`: a bitwise majority vote over XXH64 shingle hashes.

    ASCII letters are lowercased, repeated shingles count each time, and ties resolve to 0. Text
    with fewer than `shingle_words` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    return simhash(text)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return enough edges to connect all fingerprints within `max_distance` bits of each other."""
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "Fingerprints of 64 bits can be searched at distances from 0 to 6."
        )
    segments = _segment_bit_ranges(max_distance // 2 + 1)
    masks = _bigint_array_literal(
        [sum(1 << bit for bit in segment) for segment in segments]
    )
    segment_index = stage(
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.posexplode(masks).alias("segment", "mask"))
        .selectExpr("segment", "fingerprint & mask AS value", "fingerprint")
    )
    buckets = stage(
        segment_index.groupBy("segment", "value").agg(
            (F.count("*") > 1).alias("shared"),
            (F.count("*") > max_bucket_size).alias("crowded"),
        )
    )
    equal_pairs = buckets.filter("shared AND NOT crowded").selectExpr(
        "segment", "value", "value AS near"
    )
    verified_pairs = (
        equal_pairs.union(_find_one_bit_pairs(buckets, segments))
        .join(segment_index.hint("merge"), ["segment", "value"])
        .join(
            segment_index.toDF("segment", "near", "other").hint("merge"),
            ["segment", "near"],
        )
        .filter("value != near OR fingerprint < other")
        .filter(f"bit_count(fingerprint ^ other) <= {max_distance}")
        .select("fingerprint", "other")
    )
    hot_bucket_rows = segment_index.join(
        buckets.filter("crowded"), ["segment", "value"], "left_semi"
    )
    return verified_pairs.union(
        _link_meet_in_the_middle(
            hot_bucket_rows.select("fingerprint").distinct(), max_distance
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `group` (its component's min fingerprint)."""
    fingerprint_col = fingerprint(clean_text(), shingle_words)
    fingerprints = stage(
        docs.select(
            document_identity(docs).alias("identity"),
            fingerprint_col.alias("fingerprint"),
        )
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    return fingerprints.join(
        components, F.expr("fingerprint = node"), "left"
    ).selectExpr("identity", "fingerprint", "coalesce(component, fingerprint) AS group")


def _find_one_bit_pairs(buckets: DataFrame, segments: list[range]) -> DataFrame:
    """Find pairs of values in a segment that differ by one bit, unless both are hot buckets.

    The join key is a variant: the wildcard position plus the remaining bits. Only two values can
    share a variant, one with a 0 at the wildcard position and one with a 1.
    """
    bit_positions = F.array(*(F.lit(list(segment)) for segment in segments))[
        F.col("segment")
    ]
    variants = buckets.withColumn("wildcard", F.explode(bit_positions)).selectExpr(
        "segment",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS rest",
        "bit_get(value, wildcard) AS hidden",
        "crowded",
    )
    zeros, ones = (variants.filter(f"hidden = {bit}").drop("hidden") for bit in (0, 1))
    # Force a sort-merge join: Spark underestimates the exploded variants and would broadcast them.
    return (
        zeros.hint("merge")
        .join(ones.withColumnRenamed("crowded", "too"), ["rest", "wildcard", "segment"])
        .filter("NOT (crowded AND too)")
        .selectExpr(
            "segment", "rest AS value", "rest | shiftleft(1L, wildcard) AS near"
        )
    )


def _link_meet_in_the_middle(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect `fingerprints` within `max_distance` bits without pairwise comparisons.

    Two fingerprints match if and only if flipping up to half the allowed bits in one, and up to
    the remainder in the other, can reach the same midpoint. All that reach a midpoint are linked to
    one within half the distance of it. Group size is bounded by the flip count: 65 at distance 2.
    """
    half_distance = max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(max_distance - half_distance + 1)
        for bits in combinations(range(BITS), count)
    ]
    link_target = F.when(F.bit_count("flip") <= half_distance, F.col("fingerprint"))
    return (
        fingerprints.withColumn("flip", F.explode(_bigint_array_literal(flip_masks)))
        .withColumn("point", F.expr("fingerprint ^ flip"))
        .select(
            "fingerprint",
            F.min(link_target).over(Window.partitionBy("point")).alias("other"),
        )
        .filter("fingerprint != other")
    )


def _segment_bit_ranges(count: int) -> list[range]:
    return [
        range(*bounds)
        for bounds in pairwise(BITS * n // count for n in range(count + 1))
    ]


def _bigint_array_literal(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return F.from_json(F.lit(str(signed.tolist())), "array<long>")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64).item()
