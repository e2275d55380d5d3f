"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Candidates are scaled by their maximum norm and augmented with one dimension that places them on the
unit sphere, and queries are normalized to unit length. A higher inner product then corresponds to a
shorter distance. Both sides are partitioned into cells by nearest pivot. Per-cell statistics bound
the distance to a query's k-th neighbour, so a candidate is replicated only to the groups of query
cells that may need it. Each group is split into bounded-size tiles that are searched exhaustively,
so a skewed cell just produces more tiles. Pivot selection affects performance, never the result.

Vectors are integer arrays, and shorter ones are zero-padded. Rows with a null id, vector or
component are dropped. Duplicate ids resolve to the lexicographically smallest vector. Ties go to
the smaller id, and scores are clamped to the bigint range. If either input is empty, the result is
empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.documents import bounded_sample
from auditlake.session import stage

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_QUERY_BATCH_SIZE = 128

# Types, narrowest first, with the magnitude below which each represents every integer exactly.
_INTEGER_TYPE_LIMITS = (("smallint", 2**15 - 1), ("int", 2**31 - 1))
_FLOAT_TYPE_LIMITS = ((np.float32, 2**24), (np.float64, 2**52))

_TOLERANCE = 1e-5
"""Slack added to each distance bound to absorb floating-point rounding error."""


@dataclass(frozen=True)
class TilingConfig:
    """Pivot count and tile sizes. The table of distance bounds has at most `pivots` squared rows."""

    pivots: int = 256
    tile_queries: int = 4096
    tile_candidates: int = 8192


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `vector` columns. Self-matches (equal ids) are excluded.
    """
    tiles = tile_join(queries, candidates, k + 1, config)
    if tiles is None:
        scores = queries.sparkSession.createDataFrame([], _SCORES_SCHEMA)
    else:
        query_tiles, candidate_tiles = (
            df.groupBy("group", "block", "shard") for df in tiles
        )
        scores = query_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda q, c: _tile_top_k(q, c, k + 1), _SCORES_SCHEMA
        )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scores.where("query_id != vec_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def tile_join(
    queries: DataFrame, candidates: DataFrame, k: int, config: TilingConfig
) -> tuple[DataFrame, DataFrame] | None:
    """Replicate both inputs across tiles so each query is co-located with its top `k` candidates.

    A tile pairs one `block` of a `group`'s queries with one `shard` of its candidates. Returns
    None if either input is empty.
    """
    (queries, query_dim, _), (candidates, dim, max_norm) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    if query_dim is None or dim is None:
        return None
    max_norm = max_norm or 1.0
    sample = bounded_sample(candidates, "vec_id", config.pivots).toArrow()
    pivots = _project_to_sphere(_to_padded_matrix(sample["vector"], dim), max_norm)
    queries, candidates = _assign_cells(queries, pivots, None), _assign_cells(
        candidates, pivots, max_norm
    )
    pivot_distances = _pairwise_distances(pivots, pivots)
    routes = _build_routing_tables(queries, candidates, pivot_distances, k, config)
    query_routes, candidate_routes = (
        F.broadcast(queries.sparkSession.createDataFrame(table)) for table in routes
    )
    tiled_queries = queries.join(query_routes, "cell").selectExpr(
        "group",
        "pmod(xxhash64(vec_id, cell), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
        "vec_id",
        "vector",
    )
    routed_candidates = candidates.join(candidate_routes, "cell").where(
        "distance >= least_distance"
    )
    tiled_candidates = routed_candidates.selectExpr(
        "group",
        "explode(sequence(0, blocks - 1)) AS block",
        "pmod(xxhash64(vec_id, cell), shards) AS shard",
        "vec_id",
        "vector",
    )
    return tiled_queries, tiled_candidates


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int | None, float | None]:
    """Return the valid, deduplicated rows with their maximum dimension and norm (None if empty).

    Vectors are replicated to many tiles, so they are cast to the narrowest integer type that fits.
    """
    df = stage(
        df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
        .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    dim, max_norm = df.selectExpr(
        "max(size(vector))", f"sqrt(max({squared_norm}))"
    ).first()
    element_type = next(
        (name for name, limit in _INTEGER_TYPE_LIMITS if (max_norm or 0) < limit),
        "bigint",
    )
    return (
        df.withColumn("vector", F.col("vector").cast(f"array<{element_type}>")),
        dim,
        max_norm,
    )


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, max_norm: float | None
) -> DataFrame:
    """Add each row's nearest pivot as `cell` and the distance to that pivot as `distance`."""

    @F.arrow_udf("cell long, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _project_to_sphere(
                _to_padded_matrix(vectors, pivots.shape[1] - 1), max_norm
            ),
            pivots,
        )
        columns = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])

    return stage(
        df.withColumn("home", find_nearest_pivot("vector")).select(
            "vec_id", "vector", "home.*"
        )
    )


def _build_routing_tables(
    queries: DataFrame,
    candidates: DataFrame,
    pivot_distances: np.ndarray,
    k: int,
    config: TilingConfig,
) -> tuple[pa.Table, pa.Table]:
    """Build the tables that route query cells and candidate cells to groups.

    A group only needs the candidates that are at least `least_distance` from their pivot. Only
    per-cell statistics are collected to the driver: size, radius and the `k` smallest distances.
    """
    aggregates = F.count("*").alias("size"), F.max("distance").alias("radius")
    query_stats, candidate_stats = (
        df.groupBy("cell")
        .agg(*aggregates)
        .toArrow()
        .to_pandas()
        .set_index("cell")
        .sort_index()
        for df in (queries, candidates)
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = candidates.select("cell", "distance", rank.alias("place")).where(
        f"place <= {k:d}"
    )
    nearest = nearest.toArrow().to_pandas()

    # By the triangle inequality, every query in a cell has its k-th neighbour within `horizon`.
    upper_bounds = (
        pivot_distances[np.ix_(query_stats.index, nearest["cell"])]
        + nearest["distance"].to_numpy()
    )
    query_stats["horizon"] = query_stats["radius"] + np.sort(upper_bounds, axis=1)[
        :, :k
    ].max(axis=1)

    query_routes, candidate_routes = [], []
    for group, cells in enumerate(
        _group_cells(query_stats["size"], pivot_distances, config.tile_queries)
    ):
        query_cells = query_stats.loc[cells]
        margin = (query_cells["radius"] + query_cells["horizon"]).to_numpy()[
            :, None
        ] + _TOLERANCE
        min_distance = (
            pivot_distances[np.ix_(cells, candidate_stats.index)] - margin
        ).min(axis=0)
        candidate_cells = candidate_stats.assign(least_distance=min_distance)[
            min_distance <= candidate_stats["radius"]
        ]
        tiling = {
            "group": group,
            "blocks": -(-query_cells["size"].sum() // config.tile_queries),
            "shards": -(-candidate_cells["size"].sum() // config.tile_candidates),
        }
        query_routes.append(query_cells[[]].assign(**tiling))
        candidate_routes.append(candidate_cells[["least_distance"]].assign(**tiling))
    return pa.table(pd.concat(query_routes).reset_index()), pa.table(
        pd.concat(candidate_routes).reset_index()
    )


def _group_cells(
    sizes: pd.Series, pivot_distances: np.ndarray, max_queries: int
) -> Iterator[np.ndarray]:
    """Group nearby cells, up to `max_queries` per group. An oversized cell gets its own group."""
    remaining = sizes.index.to_numpy()
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        num_cells = max(
            1, np.searchsorted(sizes[remaining].cumsum(), max_queries, "right")
        )
        yield remaining[:num_cells]
        remaining = remaining[num_cells:]


def _tile_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query within one tile."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        # `argmax` returns the first maximum, so sorting breaks ties by the smallest id.
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        candidate_matrix = _to_padded_matrix(candidates["vector"])
        for batch, scores in _inner_products(
            _to_padded_matrix(queries["vector"], candidate_matrix.shape[1]),
            candidate_matrix,
        ):
            rows = np.arange(len(scores))
            for _ in range(min(k, len(candidate_ids))):
                best = scores.argmax(axis=1)
                results.append(
                    [
                        query_ids[batch],
                        candidate_ids[best],
                        scores[rows, best].astype(np.int64),
                    ]
                )
                scores[rows, best] = -np.inf
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _inner_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield inner products per batch of `left`, in the fastest dtype with exact partial sums."""
    abs_left = np.abs(left, dtype=float)
    abs_right = np.abs(right, dtype=float)
    upper_bound = abs_left.sum(axis=1).max() * abs_right.max(initial=0)
    dtype = next(
        (dtype for dtype, limit in _FLOAT_TYPE_LIMITS if upper_bound < limit), object
    )
    right = right.astype(dtype).T
    for start in range(0, len(left), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = left[batch].astype(dtype) @ right
        yield batch, scores.clip(-(2**63), 2**63 - 1) if dtype is object else scores


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack `vectors` as matrix rows, zero-padded or truncated to `dim` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _project_to_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Project `vectors` onto the unit sphere. Pass `max_norm` for candidates, None for queries."""
    norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    if max_norm is None:
        return np.hstack([vectors / np.maximum(norms, 1), np.zeros_like(norms)])
    return np.hstack(
        [vectors / max_norm, np.sqrt(np.maximum(1 - (norms / max_norm) ** 2, 0))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
