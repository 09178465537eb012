"""Exact k-nearest-neighbour search without an all-pairs comparison.

The vectors are recursively split at quantiles into cells of equal, bounded size, as in a k-d tree. Each
point first searches its own cell to get an upper bound on the distance to its neighbours. It then
traverses the tree with one join per level and searches only the cells whose bounding box is within that radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from touchline.workspace import materialize

POINTS_PER_CELL = 2048

_SPLIT_QUANTILES = (0.25, 0.5, 0.75)
_BRANCHING_FACTOR = len(_SPLIT_QUANTILES) + 1
_QUERY_BATCH_SIZE = 32
_MAX_BROADCAST_CELLS = 65_536


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each (id, vector) as (id, rank, neighbour, distance), ties broken by id."""
    # Deduplicate identical vectors into one site. Only a site's k + 1 lowest ids can be neighbours of any point.
    candidate_points = _top_n_per_key(points, "vector", ["id"], k + 1)
    sites = materialize(
        candidate_points.groupBy("vector").agg(
            F.min("id").alias("site"), collect_list("id").alias("ids")
        )
    )
    num_levels = math.ceil(
        math.log(max(sites.count() / points_per_cell, 1), _BRANCHING_FACTOR)
    )
    sites = sites.withColumn("cell", lit(0).cast("long"))
    for level in range(num_levels):
        sites = materialize(_split_cells(sites, level, dimensions))

    local_neighbours = materialize(
        _search_cells(sites.withColumn("radius", lit(math.inf)), sites, k + 1)
    )
    radii = local_neighbours.groupBy("site").agg(
        when(count("*") > k, F.max("distance")).otherwise(math.inf).alias("radius")
    )
    cell_queries = _find_cells_within_radius(
        sites.join(radii, "site"), sites, num_levels, dimensions
    )
    top_neighbours = _top_n_per_key(
        local_neighbours.unionByName(_search_cells(cell_queries, sites, k + 1)),
        "site",
        ["distance", "neighbour"],
        k + 1,
    )
    neighbour_lists = top_neighbours.groupBy("site").agg(
        sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest")
    )

    nearest_excluding_self = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    ranked = points.join(sites.join(neighbour_lists, "site"), "vector").select(
        "id", posexplode(nearest_excluding_self)
    )
    return ranked.selectExpr("id", "pos + 1 AS rank", "col.neighbour", "col.distance")


def _top_n_per_key(df: DataFrame, key: str, order_by: list[str], n: int) -> DataFrame:
    """Return the first ``n`` rows per key. Spark applies the limit in each task before the shuffle, avoiding skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def _broadcast_if_few_cells(df: DataFrame, level: int) -> DataFrame:
    """Broadcast per-cell rows at the top levels, which are small and have too few join keys to parallelise a join."""
    return broadcast(df) if _BRANCHING_FACTOR**level <= _MAX_BROADCAST_CELLS else df


def _split_cells(sites: DataFrame, level: int, dimensions: int) -> DataFrame:
    """Split each cell along its highest-variance axis. A tiny jitter breaks ties to keep the child cells balanced."""
    jitter = expr("xxhash64(site) * 1e-28D")
    axis_stats = (
        struct(
            stddev_pop(col("vector")[axis]),
            lit(axis).alias("axis"),
            percentile_approx(
                col("vector")[axis] + jitter, list(_SPLIT_QUANTILES), 200
            ).alias("cuts"),
        )
        for axis in range(dimensions)
    )
    splits = sites.groupBy("cell").agg(array_max(array(*axis_stats)).alias("split"))
    child_index = size(
        F.filter(
            "split.cuts",
            lambda threshold: threshold < get("vector", col("split.axis")) + jitter,
        )
    )
    with_splits = sites.join(_broadcast_if_few_cells(splits, level), "cell")
    return with_splits.withColumn(
        "cell", col("cell") * _BRANCHING_FACTOR + child_index
    ).drop("split")


def _find_cells_within_radius(
    queries: DataFrame, sites: DataFrame, num_levels: int, dimensions: int
) -> DataFrame:
    """Return one row per query and cell whose bounding box is within the query's radius, excluding its own cell."""
    axes = range(dimensions)
    bounds = [
        expr(f"{bound}(vector[{axis}]) AS {bound}{axis}")
        for axis in axes
        for bound in ("min", "max")
    ]
    squared_distances = (
        f"pow(greatest(min{axis} - vector[{axis}], vector[{axis}] - max{axis}, 0), 2)"
        for axis in axes
    )
    within_radius = f"sqrt({' + '.join(squared_distances)}) <= radius"
    cell_queries = queries.selectExpr(
        "site", "vector", "radius", "cell AS home", "0L AS cell"
    )
    for level in range(1, num_levels + 1):
        ancestor = expr(f"cell div {_BRANCHING_FACTOR ** (num_levels - level)} AS cell")
        bounding_boxes = _broadcast_if_few_cells(
            sites.groupBy(ancestor).agg(*bounds), level
        )
        children = expr(
            f"explode(sequence(cell * {_BRANCHING_FACTOR}, (cell + 1) * {_BRANCHING_FACTOR} - 1))"
        )
        cell_queries = (
            cell_queries.withColumn("cell", children)
            .join(bounding_boxes, "cell")
            .filter(within_radius)
            .select(*cell_queries.columns)
        )
    return cell_queries.filter("cell <> home")


def _search_cells(queries: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    queries_by_cell = queries.select("cell", "site", "vector", "radius").groupBy("cell")
    points_by_cell = sites.selectExpr(
        "cell AS own_cell", "vector AS position", "explode(ids) AS id"
    ).groupBy("own_cell")
    return queries_by_cell.cogroup(points_by_cell).applyInArrow(
        lambda queries, points: _search_cell(queries, points, k),
        "site bigint, neighbour bigint, distance double",
    )


def _search_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest points in one cell, including ties, limited to the query's radius."""
    sites = queries["site"].to_numpy()
    ids = points["id"].to_numpy()
    radii = queries["radius"].to_numpy()
    results = [
        pa.table({"site": sites[:0], "neighbour": ids[:0], "distance": radii[:0]})
    ]
    coords_by_axis = (
        list(zip(_to_axis_major(queries["vector"]), _to_axis_major(points["position"])))
        if len(sites)
        else []
    )
    for start in range(0, len(sites), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        distances = np.sqrt(
            sum(
                np.subtract.outer(query_coords[batch], point_coords) ** 2
                for query_coords, point_coords in coords_by_axis
            )
        )
        kth = min(k, len(ids)) - 1
        max_distances = np.minimum(np.partition(distances, kth)[:, kth], radii[batch])
        query_idx, point_idx = np.nonzero(distances <= max_distances[:, None])
        results.append(
            pa.table(
                {
                    "site": sites[batch][query_idx],
                    "neighbour": ids[point_idx],
                    "distance": distances[query_idx, point_idx],
                }
            )
        )
    return pa.concat_tables(results)


def _to_axis_major(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1).T
    )
