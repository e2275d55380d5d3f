"""The Voronoi join matches brute-force pairwise scoring while shuffling less data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditlake.llm import plans, statements, voronoi
from tests.llm.support import sort_rows, collect_tuples
from tests.support import assert_same_rows, records, run_sql

SMALL_TILES = voronoi.TilingConfig(pivots=40, tile_queries=12, tile_candidates=60)


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).selectExpr(
        "*", "1 AS cell", "2 AS score", "3 AS group"
    )


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def generate_clustered_vectors(count, lengths=(1000, 1000)):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(12, 4))[rng.integers(12, size=count)]
    points += rng.normal(scale=0.05, size=points.shape)
    points *= rng.uniform(*lengths, (count, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    return list(enumerate(points.astype(int).tolist()))


@pytest.mark.parametrize(
    "rows",
    [
        generate_clustered_vectors(900),
        generate_clustered_vectors(600, lengths=(1, 1000)),
        [
            (n, [5, 5, 0, 1] if n % 3 == 0 else vector)
            for n, vector in generate_clustered_vectors(600)
        ],
        [
            (0, [0, 0]),
            (3, []),
            (6, [2**40, 1]),
            (1, [2**40, 3]),
            (9, [2**20 + 1, 1, 9]),
            (2, [-4]),
        ],
        [(0, [1]), (1, [2])],
    ],
    ids=["clusters", "lengths", "ties", "extremes", "few"],
)
def test_join_matches_brute_force(spark, rows):
    queries = [row for row in rows if row[0] % 3 == 0]
    result = voronoi.top_inner_products(
        table(spark, queries), table(spark, rows), 5, SMALL_TILES
    )
    assert collect_tuples(result) == sort_rows(reference_top_k(queries, rows, 5))


@pytest.mark.parametrize("size", [2**12 - 1, 2**12 + 1, 2**15, 2**26 + 1, 2**31])
def test_scores_are_exact_at_numeric_type_boundaries(spark, size):
    rows = list(
        enumerate([[size, 0], [size - 1, 1], [size - 1, 0], [-size, 0], [1, 1]])
    )
    result = voronoi.top_inner_products(table(spark, rows), table(spark, rows), 5)
    assert collect_tuples(result) == sort_rows(reference_top_k(rows, rows, 5))


def test_prunes_most_candidate_group_pairs(spark):
    vectors = table(spark, generate_clustered_vectors(2000))
    queries, candidates = voronoi.tile_join(
        vectors.filter("vec_id % 10 = 0"), vectors, 6, SMALL_TILES
    )
    assert (
        candidates.count()
        < 0.3 * 2000 * queries.select("group", "block").distinct().count()
    )


def test_splits_skewed_cell_into_tiles(spark):
    vectors = table(spark, [(n, [7, 7]) for n in range(600)])
    for join_side, tile_size in zip(
        voronoi.tile_join(vectors, vectors, 6, SMALL_TILES), (12, 60)
    ):
        rows_per_tile = join_side.groupBy("group", "block", "shard").count()
        assert rows_per_tile.agg(F.max("count")).first()[0] <= 2 * tile_size


def test_handles_invalid_rows_duplicates_and_empty_inputs(spark):
    float_vectors = [
        [0.5, -0.001],
        [0.25, None],
        None,
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0],
    ]
    rows = [*enumerate(float_vectors), (5, [1.0, 1.0]), (None, [9.0, 9.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = embeddings.withColumn("vector", voronoi.quantize(F.col("embedding"), 256))
    result = voronoi.top_inner_products(vectors, vectors, 5)
    assert collect_tuples(result) == [(0, 1, 5, 127 * 256), (5, 1, 0, 127 * 256)]
    for join_sides in ((vectors, vectors.limit(0)), (vectors.limit(0), vectors)):
        empty_result = voronoi.top_inner_products(*join_sides, 5)
        assert empty_result.count() == 0 and empty_result.dtypes == result.dtypes


def test_plan_matches_reference_sql(spark, larger_dir):
    expected = run_sql(larger_dir, statements.TOP_NEIGHBOURS_SQL).to_pylist()
    assert_same_rows(records(plans.top_neighbours(spark, larger_dir)), expected)
