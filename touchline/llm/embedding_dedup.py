"""Group near-duplicate embeddings using a similarity join over an inverted multi-index.

1. Identical vectors with the same label are deduplicated into one weighted point.
2. The index is fitted on a sample. The number of cells each point probes is tuned to reach the target recall on both
   synthetic neighbours exactly at the threshold and the true neighbours of some query points, found by a full scan.
3. Each point is indexed in its nearest (home) cell and probes its nearest cells. A pair is only compared from the
   lower-numbered cell, so no link is counted twice. Each task receives a bounded tile of indexed and probing points,
   verifies candidates by exact cosine similarity, and returns link counts and a spanning forest instead of the pairs.
4. Near-duplicates can skew a cell to millions of points. Those within half the threshold angle of a chosen centre form
   a ball. By the triangle inequality all its members are linked, so the ball is indexed as a single point. A probing
   point is only compared with individual members if the bounds can neither accept nor reject the whole ball.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    count,
    count_if,
    exists,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import salted_join, broadcast_or_salted_join
from touchline.llm.multi_index import MultiIndex
from touchline.llm.vectors import as_matrix, is_finite, normalize_rows
from touchline.operators.combine import create_small_dataframe, union_all
from touchline.operators.components import connected_components
from touchline.workspace import materialize

MAX_CODES = 1024
RECALL_TRIALS = 2000
ROW_BATCH_SIZE = 2048
COSINE_BATCH_SIZE = 1 << 20

# Angles are computed with arccos, which is only accurate to about 1e-8 for angles near zero.
_ANGLE_TOLERANCE = 1e-6
_SEARCH_RESULT_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    The codebooks are fitted on at most ``sample_rows`` points and sized for about ``cell_rows`` points per cell in the
    largest label. Recall is measured on ``query_rows`` sampled points. A tile holds about ``tile_rows`` indexed points
    and as many probing points, and a ball is built for each cell with more than ``crowd_rows`` points. Neither
    ``tile_rows`` nor ``crowd_rows`` affects the result.
    """

    min_cosine: float = 0.93
    recall: float = 0.995
    sample_rows: int = 16384
    query_rows: int = 256
    cell_rows: int = 16
    tile_rows: int = 16384
    crowd_rows: int = 128


def find_near_duplicate_vectors(
    df: DataFrame, config: SearchConfig = SearchConfig(), label: Column | str = "label"
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, a ``kept`` flag and the search ``recall`` for each row.

    Two rows are linked if they share a label and the cosine similarity of their ``embedding`` is at least
    ``min_cosine``. There are no false positives, and the expected recall is at least ``config.recall``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id in the connected component, and rows with
    that id are kept. ``recall`` is the lower of the two measured recalls, or null for rows excluded from the search.

    A row is excluded if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows are linked like any identical vectors. A
    null id is only used as ``component_id`` if the component has no other id. Empty input gives an empty result, and
    other columns are ignored.
    """
    is_valid = (
        is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
        & isnotnull(label)
    )
    digest = struct(
        *(
            xxhash64(lit(seed), label, "embedding").alias(f"half{seed}")
            for seed in range(2)
        )
    )
    keyed = df.select("vec_id", when(is_valid, digest), label, "embedding")
    keyed = keyed.toDF("vec_id", "digest", "label", "vector")
    first_values = (first(name).alias(name) for name in ("label", "vector"))
    points = keyed.filter("digest IS NOT NULL").groupBy("digest")
    points = points.agg(
        *first_values, count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    points = materialize(points.withColumn("node", monotonically_increasing_id()))

    results = [create_small_dataframe(df.sparkSession, [], _SEARCH_RESULT_SCHEMA)]
    recalls = []
    for (dim,) in points.select(size("vector")).distinct().collect():
        matches, recall = _search_links(points.filter(size("vector") == dim), config)
        results = [*results, matches]
        recalls = [*recalls, recall]
    matches = materialize(union_all(results))

    components = connected_components(
        matches.filter("node <> root").select("node", "root")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = points.join(link_counts, "node", "left").join(components, "node", "left")
    n_links = "zeroifnull(links) + weight - 1 AS n_links"
    linked = materialize(
        linked.selectExpr(
            "digest", "first_id", "coalesce(component, node) AS component", n_links
        )
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(linked, component_ids, "component", "digest").select(
        "digest", "n_links", "component_id"
    )
    ids = materialize(keyed.select("vec_id", "digest"))
    searched = salted_join(ids, assignments, "digest", "vec_id").withColumn(
        "recall", lit(min(recalls, default=1.0))
    )
    excluded = ids.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    kept_expr = "vec_id <=> component_id AS kept"
    return union_all([searched, excluded]).selectExpr(
        "vec_id", "n_links", "component_id", kept_expr, "recall"
    )


def fit_index(
    points: DataFrame, max_label_count: int, config: SearchConfig
) -> tuple[MultiIndex, int, float]:
    """Fit an index and return it with the probe count needed for the target recall and the recall measured there."""
    columns = "vector", "node", xxhash64("label").alias("label")
    sample_table = (
        points.orderBy("digest").limit(config.sample_rows).select(*columns).toArrow()
    )
    sample = normalize_rows(as_matrix(sample_table["vector"]))
    index = MultiIndex.fit(
        sample, min(math.isqrt(max_label_count // config.cell_rows) + 1, MAX_CODES)
    )
    queries = [
        np.asarray(col)[: config.query_rows]
        for col in (sample, sample_table["node"], sample_table["label"])
    ]
    hashed = points.select(*columns)
    scanned = hashed.mapInArrow(
        partial(_count_required_probes, index, config.min_cosine, *queries),
        "visits long, pairs long",
    )
    observed = scanned.groupBy("visits").agg(F.sum("pairs")).toArrow()

    synthetic = np.bincount(
        index.visits_at_cosine(sample, config.min_cosine, RECALL_TRIALS),
        minlength=index.cells + 1,
    )
    histograms = synthetic, np.bincount(
        *(col.to_numpy() for col in observed.columns), minlength=index.cells + 1
    )
    recall_curve = np.min(
        [np.cumsum(hist) / hist.sum() for hist in histograms if hist.any()], axis=0
    )
    num_probes = (
        max(int(np.searchsorted(recall_curve, config.recall)), 1)
        if config.recall < 1
        else index.cells
    )
    return index, num_probes, float(recall_curve[num_probes])


def _search_links(points: DataFrame, config: SearchConfig) -> tuple[DataFrame, float]:
    """Find links among points of the same dimension, and return the results with the measured recall.

    Each result row has a ``node``, a partial count of its ``links`` and a ``root`` that it is connected to.
    """
    label_counts = materialize(points.groupBy("label").count())
    index, num_probes, recall = fit_index(
        points, label_counts.agg(F.max("count")).first()[0], config
    )
    # Range-partition each label's cells so that a partition holds about one tile of indexed points.
    widths = label_counts.selectExpr(
        "label", f"ceil({index.cells} / ceil(count / {config.tile_rows})) AS stretch"
    )
    joined = _join_lookup(
        points.select("node", "label", "vector", "weight"), widths, "label"
    )
    assigned = joined.mapInArrow(
        partial(_assign_cells, index, num_probes),
        f"{joined.schema.toDDL()}, home int, cells array<int>",
    )
    assigned, balls = _assign_balls(materialize(assigned), config)

    def get_partition(cell: Column) -> Column:
        return floor(cell / F.col("stretch"))

    indexed = (
        assigned.filter("ball IS NULL")
        .withColumn("radius", lit(None).cast("double"))
        .unionByName(balls, True)
    )
    indexed = indexed.withColumn(
        "place", struct("label", get_partition(F.col("home")).alias("part"))
    )
    probes = assigned.withColumn(
        "part", explode(array_distinct(transform("cells", get_partition)))
    )
    partition_cells = F.filter(
        "cells", lambda cell: get_partition(cell) == F.col("part")
    )
    probes = probes.withColumns(
        {"cells": partition_cells, "place": struct("label", "part")}
    )
    matches = materialize(_compare_in_tiles(indexed, probes, config))
    if balls.isEmpty():
        return matches.drop("undecided"), recall

    ball_points = assigned.filter("ball IS NOT NULL")
    undecided = assigned.join(
        matches.filter("undecided").selectExpr("node", "root AS place"), "node"
    )
    undecided = undecided.withColumns({"cells": array(lit(0)), "home": lit(-1)})
    members = ball_points.withColumns(
        {"place": F.col("ball"), "home": lit(0), "radius": lit(None).cast("double")}
    )
    decided = matches.filter("NOT undecided").drop("undecided")
    ball_links = union_all(
        [decided.filter("node < 0"), balls.selectExpr("node", "weight AS links")]
    )
    ball_links = ball_links.groupBy(F.col("node").alias("ball")).agg(
        F.sum("links").alias("links")
    )
    member_links = _join_lookup(ball_points, ball_links, "ball").selectExpr(
        "node", "links - weight AS links", "ball AS root"
    )
    return (
        union_all(
            [
                decided,
                member_links,
                _compare_in_tiles(members, materialize(undecided), config).drop(
                    "undecided"
                ),
            ]
        ),
        recall,
    )


def _assign_balls(
    points: DataFrame, config: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the points with a nullable ``ball``, and the balls as points with a ``radius`` and a negative ``node``.

    A ball's centre is chosen by hash from the cell's points, so it is most likely one of the near-duplicates that
    cause the skew.
    """
    with_cell = points.withColumn("cell", struct("label", "home"))
    centre_node = min_by("node", xxhash64("vector")).alias("node")
    hot_cells = with_cell.groupBy("cell").agg(centre_node, count("*").alias("size"))
    hot_cells = materialize(
        hot_cells.filter(F.col("size") > config.crowd_rows).select("node")
    )
    centres = with_cell.join(hot_cells, "node", "left_semi").withColumn(
        "node", -1 - F.col("node")
    )
    if hot_cells.isEmpty():
        return points.withColumn("ball", lit(None).cast("long")), points.withColumn(
            "radius", lit(0.0)
        ).limit(0)

    @arrow_udf("double")
    def compute_angle(left: pa.Array, right: pa.Array) -> pa.Array:
        cosines = (
            normalize_rows(as_matrix(left)) * normalize_rows(as_matrix(right))
        ).sum(axis=1)
        return pa.array(np.arccos(cosines.clip(-1, 1)) + _ANGLE_TOLERANCE)

    centre_lookup = centres.selectExpr("cell", "node AS ball", "vector AS centre")
    with_centre = _join_lookup(with_cell, centre_lookup, "cell", "left")
    with_angle = with_centre.withColumn(
        "angle", compute_angle("vector", coalesce("centre", "vector"))
    )
    ball_id = when(F.col("angle") <= math.acos(config.min_cosine) / 2, F.col("ball"))
    with_angle = materialize(
        with_angle.withColumn("ball", ball_id).drop("cell", "centre")
    )
    by_ball = with_angle.groupBy(F.col("ball").alias("node"))
    ball_stats = by_ball.agg(
        F.sum("weight").alias("weight"), F.max("angle").alias("radius")
    )
    return with_angle.drop("angle"), materialize(
        centres.drop("weight", "cell").join(ball_stats, "node")
    )


def _compare_in_tiles(
    indexed: DataFrame, probes: DataFrame, config: SearchConfig
) -> DataFrame:
    """Compare probing points with the indexed points that share their ``place`` key.

    Both sides are hash-partitioned into blocks of about ``tile_rows``. Each pair of blocks is a tile for one task.
    """
    columns = ["place", "node", "vector", "weight", "home"]
    indexed_side = indexed.selectExpr(*columns, "radius", "true AS resident")
    combined = union_all(
        [
            indexed_side,
            probes.selectExpr(*columns, "cells", "ball", "false AS resident"),
        ]
    )
    block_counts = (
        ceil(count_if(expr(side)) / config.tile_rows)
        for side in ("resident", "NOT resident")
    )
    tiling = (
        combined.groupBy("place")
        .agg(*block_counts)
        .toDF("place", "across", "down")
        .filter("across * down > 0")
    )
    replicated = _join_lookup(combined, tiling, "place").selectExpr(
        "*",
        "pmod(xxhash64(node), if(resident, across, down)) AS own",
        "explode(sequence(0, if(resident, down, across) - 1)) AS other",
    )
    tiles = replicated.withColumn(
        "tile", expr("if(resident, own * down + other, other * down + own)")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config.min_cosine)

    by_tile = tiles.select("tile", *combined.columns).groupBy("place", "tile")
    return by_tile.applyInArrow(verify, f"{_SEARCH_RESULT_SCHEMA}, undecided boolean")


def _join_lookup(
    points: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key to points whose join key may be heavily skewed."""
    lookup = materialize(lookup)
    lookup_bytes = lookup.agg(F.sum(length(to_json(struct("*"))))).first()[0] or 0
    return broadcast_or_salted_join(points, lookup, key, "node", lookup_bytes, how)


def _iter_normalized_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    blocks = (
        batch.slice(i, ROW_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), ROW_BATCH_SIZE)
    )
    return ((block, normalize_rows(as_matrix(block["vector"]))) for block in blocks)


def _count_required_probes(
    index: MultiIndex,
    min_cosine: float,
    queries: np.ndarray,
    nodes: np.ndarray,
    labels: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the queries' neighbours by brute force and yield histograms of the probe counts needed to reach them."""
    for block, vectors in _iter_normalized_blocks(batches):
        is_match = (queries @ vectors.T >= min_cosine) & (
            labels[:, None] == block["label"].to_numpy()
        )
        is_match &= nodes[:, None] != block["node"].to_numpy()
        homes = index.home_cells(vectors) if is_match.any() else None
        counts = [
            index.visits_to_reach(queries[i], homes[is_match[i]])
            for i in np.flatnonzero(is_match.any(axis=1))
        ]
        if counts:
            yield pa.record_batch(
                list(np.unique(np.concatenate(counts), return_counts=True)),
                ["visits", "pairs"],
            )


def _assign_cells(
    index: MultiIndex, visits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each point's ``home`` cell and the ``cells`` it probes, excluding those numbered below its home cell."""
    for block, vectors in _iter_normalized_blocks(batches):
        nearest = index.nearest_cells(vectors, visits)
        probe_mask = nearest >= nearest[:, :1]
        cells = pa.ListArray.from_arrays(
            np.cumsum([0, *probe_mask.sum(axis=1)], dtype=np.int32), nearest[probe_mask]
        )
        yield block.append_column("home", pa.array(nearest[:, 0])).append_column(
            "cells", cells
        )


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's candidate pairs and return the link count and union-find root of each linked row.

    Probing points that a ball's bounds can neither accept nor reject are returned as ``undecided``.
    """
    vectors = normalize_rows(as_matrix(tile["vector"]))
    nodes, weights, homes, radii = (
        tile[name].to_numpy() for name in ("node", "weight", "home", "radius")
    )
    max_angle = math.acos(min_cosine)
    is_ball = nodes < 0
    accept_threshold = np.where(is_ball, np.cos(max_angle - radii), min_cosine)
    candidate_threshold = np.where(
        is_ball, np.cos(np.minimum(max_angle + radii, np.pi)), min_cosine
    )
    # Within its home cell a point is only compared with lower node ids, which includes balls. Ball members skip this.
    node_limit = np.where(tile["ball"].is_valid().to_numpy(), nodes.min(), nodes)

    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    undecided = [np.zeros((2, 0), np.intp)]
    for probe_rows, indexed_rows in _iter_candidate_blocks(tile):
        cosines = vectors[probe_rows] @ vectors[indexed_rows].T
        row_idx, col_idx = np.nonzero(cosines >= candidate_threshold[indexed_rows])
        left = probe_rows[row_idx]
        right = indexed_rows[col_idx]
        is_eligible = (homes[left] != homes[right]) | (nodes[right] < node_limit[left])
        is_match = cosines[row_idx, col_idx] >= accept_threshold[right]
        if is_eligible.any():
            undecided.append(np.stack([left, right])[:, is_eligible & ~is_match])
            left = left[is_eligible & is_match]
            right = right[is_eligible & is_match]
            np.add.at(links, left, weights[right])
            np.add.at(links, right, weights[left])
            _union_sets(roots, left, right)

    linked, (undecided_probes, undecided_balls) = np.flatnonzero(links), np.concatenate(
        undecided, axis=1
    )
    return pa.table(
        {
            "node": nodes[np.r_[linked, undecided_probes]],
            "links": np.r_[links[linked], np.zeros_like(undecided_probes)],
            "root": nodes[np.r_[_find_roots(roots, linked), undecided_balls]],
            "undecided": np.arange(len(linked) + len(undecided_probes)) >= len(linked),
        }
    )


def _iter_candidate_blocks(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's probing and indexed row indices from the tile's two inverted lists, in bounded blocks."""
    homes = tile["home"].to_numpy()
    cells = tile["cells"].combine_chunks()
    indexed_rows = np.flatnonzero(tile["resident"].to_numpy())
    indexed_rows = indexed_rows[np.argsort(homes[indexed_rows])]
    order = np.argsort(probed_cells := cells.flatten().to_numpy())
    probe_rows = pc.list_parent_indices(cells).to_numpy()[order]
    probed_cells = probed_cells[order]
    indexed_cells, starts = np.unique(homes[indexed_rows], return_index=True)
    spans = zip(
        np.searchsorted(probed_cells, indexed_cells),
        np.searchsorted(probed_cells, indexed_cells, "right"),
    )
    for (start, end), (probe_start, probe_end) in zip(
        pairwise([*starts, len(indexed_rows)]), spans
    ):
        step = max(COSINE_BATCH_SIZE // (end - start), 1)
        for offset in range(probe_start, probe_end, step):
            yield probe_rows[offset : min(offset + step, probe_end)], indexed_rows[
                start:end
            ]


def _find_roots(parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the union-find root of each row, applying path compression in place."""
    current = parents[rows]
    while not np.array_equal(current, ancestors := parents[current]):
        parents[current] = parents[ancestors]
        current = parents[current]
    parents[rows] = current
    return current


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = (
            np.maximum(left, right)[left != right],
            np.minimum(left, right)[left != right],
        )
        np.minimum.at(parents, left, right)
