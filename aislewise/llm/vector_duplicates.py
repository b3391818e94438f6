"""Near-duplicate embedding detection using an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity c are sqrt(2 - 2c) apart. If the coordinates are split into blocks, and each block
gets a share of that squared distance proportional to its width, then a matching pair is within that share in at least
one block. A range join on each low-dimensional block therefore finds every match. A random rotation is applied first
so that all blocks are equally selective.

The range join is an equi-join on grid cells that shuffles only the block's own coordinates. Full vectors are then
joined back for the entries that have a candidate match. Skewed cells are split into tiles, and each tile emits counts
and a spanning forest instead of pairs. Large near-duplicate clusters are handled by `vector_cliques`: their members
take part in the join as usual, but aren't compared with each other.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.llm.batches import (
    to_binary_array,
    mix64,
    get_bytes_and_offsets,
    ship_library,
)
from aislewise.llm.copies import group_exact_duplicates, with_component_id
from aislewise.llm.vector_cliques import (
    NO_CLIQUE,
    build_clique_edges,
    compute_orthants,
    with_cliques,
)
from aislewise.llm.vectors import batch_by_dimensions, normalise_vectors
from aislewise.operators.components import connected_components
from aislewise.operators.joins import join_null_safe
from aislewise.sources.scratch import Materializer, materialize, scratch_tables

# Fixed-point scale for quantising rotated coordinates. Distances between them then have no rounding error,
# so every task agrees on the first block in which a pair is within the radius.
_SCALE = 1 << 14
_TILE = ("cell", "low_part", "high_part")


@dataclass(frozen=True)
class VectorSimilarityConfig:
    """Vectors match if their cosine similarity is at least `cosine`. The other settings affect only performance."""

    cosine: float = 0.98
    block_width: int = 8
    tile_rows: int = 1024
    seed: int = 0

    def blocks(self, dimensions: int) -> list[slice]:
        starts = range(0, dimensions, self.block_width)
        return [
            slice(start, min(start + self.block_width, dimensions)) for start in starts
        ]

    def radius(self, width: int, dimensions: int) -> float:
        """Return a block's share of the distance threshold, plus a margin for quantisation error in both points."""
        return (
            _SCALE * math.sqrt((2 - 2 * self.cosine) * width / dimensions)
            + math.sqrt(width)
            + 1
        )


@cache
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    ).Q


def _pack_points(points: np.ndarray) -> pa.Array:
    return to_binary_array(
        points.astype("<i2").ravel(), np.arange(len(points) + 1) * points.shape[1]
    ).cast(pa.binary())


def _unpack_points(column: pa.Array) -> np.ndarray:
    return (
        get_bytes_and_offsets(column)[0]
        .view("<i2")
        .reshape(len(column), -1)
        .astype(np.float64)
    )


def _rotate_vectors(
    closeness: VectorSimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for dimensions, batch in batch_by_dimensions(batches):
        rotated = normalise_vectors(batch["vector"]) @ _random_rotation_matrix(
            dimensions, closeness.seed
        )
        batch = batch.append_column("point", _pack_points(np.rint(rotated * _SCALE)))
        yield batch.append_column("orthant", pa.array(compute_orthants(rotated)))


def _assign_grid_cells(
    points: np.ndarray, target_cells: np.ndarray, spread: float, radius: float
) -> tuple[np.ndarray, ...]:
    """Return the row index, cell hash and home-cell flag for each assignment of a point to a grid cell.

    A point's home cell is the one containing it. It is also replicated to the lexicographically later cells within
    `radius`. Two nearby points therefore share exactly one cell that is home to either: the later of their home cells.
    """
    n_axes = np.minimum(np.ceil(np.log2(np.maximum(target_cells, 1))), points.shape[1])
    bins_per_axis = np.maximum(target_cells ** (1 / points.shape[1]), 2)
    cell_widths = np.ceil(np.maximum(spread / np.floor(bins_per_axis), 2 * radius + 1))
    rows = np.arange(len(points))
    is_home = np.ones(len(points), bool)
    cells = np.zeros(len(points), np.uint64)
    squared_dists = np.zeros(len(points))
    for axis in range(points.shape[1]):
        uses_axis = axis < n_axes[rows]
        index, offset = np.divmod(points[rows, axis], cell_widths[rows])
        in_upper_half = 2 * offset >= cell_widths[rows]
        neighbour_squared_dists = (
            squared_dists
            + np.where(in_upper_half, cell_widths[rows] - offset, offset) ** 2
        )
        replicate = (
            uses_axis
            & (neighbour_squared_dists <= radius**2)
            & (in_upper_half | ~is_home)
        )
        indexes = np.concatenate(
            [index * uses_axis, (index + 2 * in_upper_half - 1)[replicate]]
        ).astype(np.int64)
        cells = mix64(np.concatenate([cells, cells[replicate]]) + 1) + indexes.view(
            np.uint64
        )
        rows = np.concatenate([rows, rows[replicate]])
        squared_dists = np.concatenate(
            [squared_dists, neighbour_squared_dists[replicate]]
        )
        is_home = np.pad(is_home, (0, len(rows) - len(is_home)))
    return rows, cells, is_home


def _build_grid_entries(
    closeness: VectorSimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's grid entries for every block. Larger `peers` groups use a finer grid."""
    for dimensions, nodes in batch_by_dimensions(batches):
        points = _unpack_points(nodes["point"])
        peers = nodes["peers"].to_numpy().view(np.uint64)
        target_cells = 4 * nodes["n_peers"].to_numpy() / closeness.tile_rows
        six_stddevs = 6 * _SCALE / math.sqrt(dimensions)
        for block_index, block in enumerate(closeness.blocks(dimensions)):
            radius = closeness.radius(block.stop - block.start, dimensions)
            rows, cells, is_home = _assign_grid_cells(
                points[:, block], target_cells, six_stddevs, radius
            )
            yield pa.record_batch(
                {
                    "cell": mix64(mix64(cells) + mix64(peers[rows] + block_index)).view(
                        np.int64
                    ),
                    "block": np.full(len(rows), block_index, np.int32),
                    "node": nodes["node"].take(rows),
                    "clique": nodes["clique"].take(rows),
                    "home": is_home,
                    "dimensions": nodes["dimensions"].take(rows),
                    "point": _pack_points(points[rows, block]),
                }
            )


def _tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell into parts of about `tile_rows` rows, and replicate each entry to every tile involving its part.

    A tile is a pair of parts. A cell's largest clique gets dedicated trailing parts, never paired with each other.
    """
    largest_clique = F.max(
        F.when(F.col("clique") != NO_CLIQUE, F.struct("count", "clique"))
    )
    clique_size = F.coalesce(largest_clique["count"], F.lit(0))
    cell_size = F.sum("count")
    skewed_cells = (
        entries.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(
            largest_clique["clique"].alias("largest"),
            F.ceil((cell_size - clique_size) / tile_rows).alias("open_parts"),
            F.ceil(clique_size / tile_rows).alias("clique_parts"),
        )
        .where("open_parts > 1 OR clique_parts > 0")
    )
    open_parts = F.coalesce("open_parts", F.lit(1))
    clique_parts = F.coalesce("clique_parts", F.lit(0))
    in_largest_clique = F.col("clique") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_tiles = F.when(in_largest_clique, open_parts).otherwise(open_parts + clique_parts)
    return (
        join_null_safe(entries, skewed_cells, ["cell"], "left")
        .where(n_tiles > 0)
        .withColumn(
            "part",
            F.when(
                in_largest_clique, open_parts + F.pmod(node_hash, clique_parts)
            ).otherwise(F.pmod(node_hash, open_parts)),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .select(*entries.columns, "part", "low_part", "high_part")
    )


def _map_tiles(
    entries: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each tile. Most tiles are too small to justify a grouped map's per-group Arrow stream."""

    def split_by_tile(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        return (
            (keys[start].tolist(), batch[start:stop])
            for start, stop in pairwise([0, *boundaries, len(batch)])
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            chain.from_iterable(map(split_by_tile, batches)), key=lambda chunk: chunk[0]
        ):
            yield from filter(
                len,
                func(pa.Table.from_batches(rows for _, rows in chunks)).to_batches(),
            )

    return (
        entries.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(process_partition, schema)
    )


def _get_join_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right row indices: the tile's two parts, or home-cell rows and all rows for a single part."""
    in_low = pc.equal(tile["part"], tile["low_part"]).to_numpy()
    in_high = pc.equal(tile["part"], tile["high_part"]).to_numpy()
    return np.flatnonzero(
        in_low & (tile["home"].to_numpy() | ~in_high)
    ), np.flatnonzero(in_high)


def _filter_owned_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, is_match: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in `is_match` that this tile owns, without duplicates."""
    part, node, clique, is_home = (
        tile[name].to_numpy() for name in ("part", "node", "clique", "home")
    )
    left_pos, right_pos = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
    src, dst = left[left_pos], right[right_pos]
    is_self_or_reversed = (
        (part[src] == part[dst]) & is_home[dst] & (node[src] >= node[dst])
    )
    in_same_clique = (clique[src] == clique[dst]) & (clique[src] != NO_CLIQUE)
    is_owned = (is_home[src] | is_home[dst]) & ~is_self_or_reversed & ~in_same_clique
    return src[is_owned], dst[is_owned]


def _within(
    left: np.ndarray,
    right: np.ndarray,
    closeness: VectorSimilarityConfig,
    dimensions: int,
) -> np.ndarray:
    """Return a mask of the point pairs within the block's radius. Two extra columns make this one matrix product."""
    squared_radius = math.floor(closeness.radius(left.shape[1], dimensions) ** 2)
    left = np.column_stack([-2 * left, (left**2).sum(axis=1), np.ones(len(left))])
    right = np.column_stack([right, np.ones(len(right)), (right**2).sum(axis=1)])
    return left @ right.T <= squared_radius


def _range_join(closeness: VectorSimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the entries of a tile that have a neighbour within their block's radius."""
    left, right = _get_join_sides(tile)
    points = _unpack_points(tile["point"].combine_chunks())
    in_radius = _within(
        points[left], points[right], closeness, tile["dimensions"][0].as_py()
    )
    neighbour_counts = np.bincount(
        np.concatenate(_filter_owned_pairs(tile, left, right, in_radius)),
        minlength=len(tile),
    )
    return tile.drop_columns(["point", "dimensions"]).filter(neighbour_counts > 0)


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return, for each of `size` rows, the smallest row index in its connected component."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _verify_candidate_pairs(
    closeness: VectorSimilarityConfig, tile: pa.Table
) -> pa.Table:
    """Return each matched `node` in a tile with `partners` (its matching row count) and its local component `root`.

    A pair belongs to the first block in which it is within the radius, so the union over all blocks counts it once.
    """
    left, right = _get_join_sides(tile)
    vectors = normalise_vectors(tile["vector"])
    is_match = vectors[left] @ vectors[right].T >= closeness.cosine
    points = _unpack_points(tile["point"].combine_chunks())
    tile_block_index = tile["block"][0].as_py()
    for block_index, block in enumerate(
        closeness.blocks(points.shape[1])[: tile_block_index + 1]
    ):
        in_radius = _within(
            points[left, block], points[right, block], closeness, points.shape[1]
        )
        is_match &= in_radius if block_index == tile_block_index else ~in_radius

    src, dst = _filter_owned_pairs(tile, left, right, is_match)
    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    columns = {
        "node": node,
        "partners": match_counts.astype(np.int64),
        "root": node[_find_component_roots(len(tile), src, dst)],
    }
    return pa.table(columns).filter(match_counts > 0)


def _find_similarity_edges(
    nodes: DataFrame, closeness: VectorSimilarityConfig, keep: Materializer
) -> DataFrame:
    """Union the output of `_verify_candidate_pairs` for all tiles and blocks with the edges within cliques."""
    with_peer_counts = join_null_safe(
        nodes, nodes.groupBy("peers").agg(F.count("*").alias("n_peers")), ["peers"]
    )
    entries = with_peer_counts.select(
        "node", "clique", "peers", "n_peers", "dimensions", "point"
    ).mapInArrow(
        partial(_build_grid_entries, closeness),
        "cell long, block int, node long, clique int, home boolean, dimensions int, point binary",
    )
    tiles = _tiles(keep(entries), closeness.tile_rows)
    candidates = _map_tiles(
        tiles,
        partial(_range_join, closeness),
        tiles.drop("point", "dimensions").schema.toNullable(),
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "copies", "vector", "point"), "node"
    )
    verified = _map_tiles(
        candidate_vectors,
        partial(_verify_candidate_pairs, closeness),
        "node long, partners long, root long",
    )
    return verified.unionByName(build_clique_edges(nodes))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    closeness: VectorSimilarityConfig = VectorSimilarityConfig(),
    group_col: str = "label",
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (its component's smallest id) and `kept` (it has that id).

    Two rows match if they have the same `group_col` value and their `embedding` vectors meet the cosine threshold in
    double precision. A row matches nothing if that value is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different lengths aren't compared. Every row is counted, so duplicate rows match
    each other; a shared id does not imply a match. `component_id` is null only if the component has no non-null id.
    Other columns are ignored, and empty input gives empty output.
    """
    ship_library(vectors.sparkSession)
    vector = F.col("embedding")
    group_key = F.col(group_col)
    is_valid = (
        group_key.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    hash_halves = (
        F.xxhash64(F.lit(seed), group_key, vector).alias(half)
        for seed, half in enumerate(("high", "low"))
    )
    rows = vectors.select(
        "vec_id",
        F.when(is_valid, F.struct(*hash_halves)).alias("fingerprint"),
        F.xxhash64(group_key, F.size(vector)).alias("peers"),
        F.size(vector).alias("dimensions"),
        vector.alias("vector"),
    )
    with scratch_tables(vectors.sparkSession) as keep:
        representative_cols = (
            F.first(name).alias(name) for name in ("peers", "dimensions", "vector")
        )
        distinct_vectors = group_exact_duplicates(rows, "vec_id", *representative_cols)
        rotated_schema = distinct_vectors.withColumns(
            {"point": F.lit(b""), "orthant": F.lit(0).cast("long")}
        ).schema
        rotated = keep(
            distinct_vectors.mapInArrow(
                partial(_rotate_vectors, closeness), rotated_schema
            )
        )
        nodes = with_cliques(rotated, closeness.cosine, closeness.tile_rows, keep)
        edges = keep(_find_similarity_edges(nodes, closeness, keep))
        spanning_edges = (
            edges.where("node <> root")
            .selectExpr("node AS one", "root AS other")
            .distinct()
        )
        results = (
            with_component_id(nodes, connected_components(spanning_edges, keep))
            .join(
                edges.groupBy("node").agg(F.sum("partners").alias("partners")),
                "node",
                "left",
            )
            .selectExpr(
                "fingerprint",
                "component_id",
                "copies - 1 + coalesce(partners, 0) AS n_links",
            )
        )
        return materialize(
            join_null_safe(rows, results, ["fingerprint"], "left")
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
            )
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )
