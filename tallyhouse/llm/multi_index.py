"""Near-duplicate embedding detection using an inverted multi-index.

Each half of a vector is quantized by its own codebook, and the pair of codes is the vector's home
cell in a product grid. A vector probes its nearest cells in multi-sequence algorithm order (Babenko
and Lempitsky, "The inverted multi-index"), and exact cosine similarity is computed against the
vectors indexed there. Probing is bounded by distance, so a vector in a dense cluster probes as many
cells as the cluster spans. That distance is increased until the search meets the target recall on
ground-truth links, found by brute force for a sample of the vectors.

Comparisons run in tiles of bounded size. Each tile emits a neighbour count and one link per vector,
so pairs within a large group are counted without being materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    lists_to_matrix,
    lengths_to_offsets,
    iter_sorted_groups,
    to_struct_array,
)
from tallyhouse.llm.columns import join_results
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.sampling import balanced_sample
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import settle, get_shuffle_partitions

VECTORS_PER_CELL = 16
MAX_CODES = 2048

# A stripe is this many consecutive cells in one grid row. A vector is shuffled once to each stripe
# it probes, with a bitmask of the probed cells.
STRIPE_CELLS = 64
MAX_STRIPES = MAX_CODES * MAX_CODES // STRIPE_CELLS

# A tile holds up to about this many of a stripe's indexed vectors, and eight times as many probing
# vectors. Only dense stripes need more than one tile.
TILE_RESIDENTS = 2048

# Recall is measured on one in `QUERY_STRIDE` vectors, or on a larger fraction of a small table.
QUERY_STRIDE = 20
MIN_QUERIES = 2000

# Candidate values for `MultiIndex.reach`. The last one covers every cell.
SEARCH_RADII = np.concatenate([[0], np.geomspace(1e-3, 4, 126), [np.inf]])

PROBES_TYPE = "array<struct<stripe: int, visited: bigint>>"
TILE_LINK_SCHEMA = "first_id bigint, partners bigint, root bigint"


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal shape and three search bounds. Cells within any bound are probed."""

    codebooks: np.ndarray
    visits: int = 1
    """Minimum number of cells to probe."""

    radius: float = 0
    """Bound on the squared distance to a cell's centroid."""

    reach: float = 0
    """Bound on how much that distance exceeds the squared distance to the home cell's centroid."""

    @classmethod
    def fit(
        cls, sample: RaggedArray, n_codes: int, min_cosine: float, target_recall: float
    ) -> MultiIndex:
        """Run k-means on each half and set the initial search bounds, which `widened` extends.

        The bounds cover every cell whose centroid is within the link distance, and enough cells to
        meet `target_recall` for synthetic neighbours at exactly `min_cosine` in a random direction.
        """
        rng = np.random.default_rng(0)
        half_width = math.ceil(np.median(sample.lengths) / 2)
        unit_vectors = _to_unit_vectors(sample, 2 * half_width)
        n_codes = min(n_codes, len(unit_vectors))
        index = cls(
            np.stack(
                [_k_means(half, n_codes, rng) for half in np.hsplit(unit_vectors, 2)]
            )
        )

        queries = unit_vectors[rng.integers(len(unit_vectors), size=1000)]
        orthogonal = rng.normal(size=queries.shape)
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbours = min_cosine * queries + math.sqrt(1 - min_cosine**2) * orthogonal
        home_cells = next(index.traverse(np.vstack([neighbours, queries])))
        found = np.zeros(len(queries), bool)
        for n_probes, cells in enumerate(
            index.traverse(np.vstack([queries, neighbours])), 1
        ):
            found |= (cells == home_cells).reshape(2, -1).any(axis=0)
            if found.mean() >= target_recall:
                break
        return replace(index, visits=n_probes, radius=2 - 2 * min_cosine)

    def widened(
        self,
        vectors: DataFrame,
        queries: pa.Table,
        min_cosine: float,
        target_recall: float,
    ) -> MultiIndex:
        """Return a copy with the smallest `reach` that meets `target_recall` on the queries.

        Queries are stratified by link count, so that dense and sparse regions cannot mask each
        other's missed links. Each stratum must meet the target by a margin of two standard errors.
        """
        hits = _count_links_by_radius(vectors, queries, self, min_cosine).cumsum(axis=1)
        hits = hits[hits[:, -1] > 0]
        recalls = hits / hits[:, -1:]
        strata = np.log2(hits[:, -1]) // 2
        below_target = np.zeros(len(SEARCH_RADII), bool)
        for stratum in np.unique(strata):
            stratum_recalls = recalls[strata == stratum]
            std_error = stratum_recalls.std(axis=0) / math.sqrt(len(stratum_recalls))
            below_target |= stratum_recalls.mean(axis=0) - 2 * std_error < target_recall
        return replace(self, reach=SEARCH_RADII[~below_target].min(initial=np.inf))

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next nearest cell of every vector, starting with its home cell.

        With both codebooks sorted by distance, the frontier holds the first unvisited cell of each
        grid row, and each step takes the nearest of those.
        """
        n_codes = self.codebooks.shape[1]
        indices = np.arange(len(unit_vectors))
        distances = [
            _distances(*pair)
            for pair in zip(np.hsplit(unit_vectors, 2), self.codebooks)
        ]
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_dists, col_dists = (np.sort(half, axis=1) for half in distances)
        col_dists = np.column_stack([col_dists, np.full(len(unit_vectors), np.inf)])
        frontier = row_dists + col_dists[:, :1]
        next_column = np.zeros(row_dists.shape, int)
        for step in range(n_codes * n_codes):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[indices, row]
            yield rows[indices, row] * MAX_CODES + columns[indices, column]
            next_column[indices, row] = column + 1
            frontier[indices, row] = (
                row_dists[indices, row] + col_dists[indices, column + 1]
            )

    def tours(self, vectors: RaggedArray) -> ProbePlan:
        """Build a probe plan with each vector's home cell and distance limit."""
        unit_vectors = _to_unit_vectors(vectors, 2 * self.codebooks.shape[2])
        row_dists, col_dists = (
            _distances(*pair)
            for pair in zip(np.hsplit(unit_vectors, 2), self.codebooks)
        )
        nearest = list(islice(self.traverse(unit_vectors), self.visits))
        indices = np.arange(len(unit_vectors))
        plan = ProbePlan(
            row_dists,
            col_dists,
            nearest[0],
            self.radius - (unit_vectors * unit_vectors).sum(axis=1),
        )
        home_dist = plan.distance(indices, nearest[0])
        last_dist = plan.distance(indices, nearest[-1])
        return replace(
            plan,
            limits=np.max([plan.limits, last_dist, home_dist + self.reach], axis=0),
        )

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the assigned cell (`home`) and the cells to probe (`stops`) for each `vector`."""
        for batch in _split_batches(batches):
            plan = self.tours(RaggedArray.of_lists(batch["vector"]))
            home_cells = pa.array(plan.homes, pa.int32())
            yield batch.append_column("home", home_cells).append_column(
                "stops", plan.stops()
            )


@dataclass(frozen=True)
class ProbePlan:
    """Codebook `_distances`, home cells and probe distance limits for a batch of vectors."""

    down: np.ndarray
    across: np.ndarray
    homes: np.ndarray
    limits: np.ndarray

    def distance(self, vector_indices: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the distance from each selected vector to its corresponding cell."""
        rows, columns = np.divmod(cells, MAX_CODES)
        return self.down[vector_indices, rows] + self.across[vector_indices, columns]

    def reach_needed(self, vector_indices: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the `reach` each vector needs to probe its given cell, or 0 if it already does."""
        distances = self.distance(vector_indices, cells)
        excess = distances - self.distance(vector_indices, self.homes[vector_indices])
        return np.where(distances <= self.limits[vector_indices], 0, excess)

    def stops(self) -> pa.Array:
        """Return each vector's stripes in ascending order, with a `visited` bitmask of cells."""
        n_codes, parts = self.down.shape[1], []
        probes_row = (
            self.down + self.across.min(axis=1, keepdims=True) <= self.limits[:, None]
        )
        for row in np.flatnonzero(probes_row.any(axis=0)):
            active = np.flatnonzero(probes_row[:, row])
            probed = (
                self.down[active, row, None] + self.across[active]
                <= self.limits[active, None]
            )
            probed = np.pad(probed, [(0, 0), (0, -n_codes % STRIPE_CELLS)])
            bits = np.ascontiguousarray(
                np.packbits(probed, axis=1, bitorder="little")
            ).view("<i8")
            idx, stripe = np.nonzero(bits)
            parts.append(
                (
                    active[idx],
                    row * MAX_CODES // STRIPE_CELLS + stripe,
                    bits[idx, stripe],
                )
            )
        vector_indices, stripes, bitmasks = map(np.concatenate, zip(*parts))
        order = np.argsort(vector_indices, kind="stable")
        probes = to_struct_array(
            stripe=np.int32(stripes[order]), visited=bitmasks[order]
        )
        return RaggedArray(
            probes, lengths_to_offsets(np.bincount(vector_indices))
        ).to_lists()


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    target_recall: float = 0.97,
    max_sample: int = 32_768,
) -> DataFrame:
    """Link `embedding` vectors whose double-precision cosine similarity is at least `min_cosine`.

    Adds `n_links`, the number of directly linked vectors; `component_id`, the smallest `vec_id` in
    the connected component; and `kept`, true for that vector. The codebooks are fitted on at most
    `max_sample` vectors. Every vector is indexed, and no link is below `min_cosine`. The search is
    widened until it meets `target_recall` on a sample of one in `QUERY_STRIDE` vectors, also capped
    at `max_sample`, each compared with the whole table.

    A vector that is null, empty or zero, or has a null or non-finite component, matches nothing.
    Vectors of different lengths never match. Rows with the same id share one result, based on one
    of their vectors chosen by content. Rows with a null id are kept, with no links or component.
    """
    vectors = settle(_select_valid_vectors(embeddings))
    by_digest = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct = settle(by_digest)
    matches = embeddings.sparkSession.createDataFrame([], TILE_LINK_SCHEMA)
    if count := distinct.count():
        corpus = distinct.withColumnRenamed("first_id", "vec_id")
        sample = _sample(corpus, max_sample)
        n_codes = min(math.ceil(math.sqrt(count / VECTORS_PER_CELL)), MAX_CODES)
        index = MultiIndex.fit(
            RaggedArray.of_lists(sample["vector"]), n_codes, min_cosine, target_recall
        )
        queries = _sample(
            corpus, min(max(count // QUERY_STRIDE, MIN_QUERIES), max_sample), seed=1
        )
        index = index.widened(corpus.drop("digest"), queries, min_cosine, target_recall)
        matches = settle(_search(distinct.drop("digest"), index, min_cosine))

    links = matches.filter("first_id != root").selectExpr(
        "first_id AS child", "root AS parent"
    )
    roots = find_component_roots(links.distinct()).withColumnRenamed(
        "child", "first_id"
    )
    link_counts = matches.groupBy("first_id").agg(F.sum("partners").alias("partners"))
    results = distinct.join(link_counts, "first_id", "left").join(
        roots, "first_id", "left"
    )
    results = results.select(
        "digest",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("parent", "first_id").alias("root"),
    )
    vec_id = F.col("vec_id").cast("bigint")
    return join_results(
        embeddings,
        lookup_join(vectors.drop("vector"), results, ["digest"]),
        {"vec_id": vec_id},
        lambda result: {
            "n_links": F.coalesce(result["n_links"], F.lit(0)),
            "component_id": F.coalesce(result["root"], vec_id),
            "kept": F.coalesce(result["root"] == vec_id, F.lit(True)),
        },
    )


def link_recall(
    grouped: DataFrame, min_cosine: float = 0.9, max_queries: int = 2000
) -> float:
    """Estimate the fraction of true links found in the output of `group_similar_vectors`.

    A sample of at most `max_queries` vectors is compared with all others by brute force.
    """
    vectors = _select_valid_vectors(grouped)
    queries = _sample(vectors, max_queries)
    query_vectors = RaggedArray.of_lists(queries["vector"])
    ids = queries["vec_id"].to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                rows = batch[start : start + 1024]
                block = RaggedArray.of_lists(rows["vector"])
                width = query_vectors.lengths.max()
                linked = (
                    _to_unit_vectors(query_vectors, width)
                    @ _to_unit_vectors(block, width).T
                    >= min_cosine
                )
                linked &= query_vectors.lengths[:, None] == block.lengths
                linked &= ids[:, None] != rows["vec_id"].to_numpy()
                yield pa.record_batch({"n": [int(linked.sum())]})

    n_true_links = (
        vectors.mapInArrow(count_links, "n bigint").agg(F.sum("n")).first()[0]
    )
    results = grouped.filter(F.col("vec_id").isin(ids.tolist())).dropDuplicates(
        ["vec_id"]
    )
    return (
        results.agg(F.sum("n_links")).first()[0] / n_true_links if n_true_links else 1.0
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select one finite, nonzero vector per id, with a `digest` to identify exact duplicates."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    by_id = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    digest = F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    return by_id.agg(F.min(vector).alias("vector")).withColumn("digest", digest)


def _sample(vectors: DataFrame, max_rows: int, seed: int = 0) -> pa.Table:
    ids = balanced_sample(
        vectors.select("vec_id", F.lit(seed).alias("label")), max_rows
    )
    sampled = vectors.select("vec_id", "vector").join(
        F.broadcast(ids), "vec_id", "left_semi"
    )
    return sampled.toArrow().sort_by("vec_id")


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[start : start + 1024] for start in range(0, len(batch), 1024))


def _count_links_by_radius(
    vectors: DataFrame, queries: pa.Table, index: MultiIndex, min_cosine: float
) -> np.ndarray:
    """Count each query's true links, bucketed by the smallest of `SEARCH_RADII` that finds them."""
    counts = np.zeros((len(queries), len(SEARCH_RADII)))

    def build_histogram(query_batch: pa.Table) -> pa.Table:
        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(query_batch) * len(SEARCH_RADII))
            query_plan = None
            for batch in _split_batches(batches):
                query_plan = query_plan or index.tours(
                    RaggedArray.of_lists(query_batch["vector"])
                )
                query_rows, match_rows = _find_links_brute_force(
                    query_batch, batch, min_cosine
                )
                if not len(query_rows):
                    continue
                linked, match_rows = np.unique(match_rows, return_inverse=True)
                match_plan = index.tours(
                    RaggedArray.of_lists(batch["vector"]).take(linked)
                )
                min_reach = np.minimum(
                    query_plan.reach_needed(query_rows, match_plan.homes[match_rows]),
                    match_plan.reach_needed(match_rows, query_plan.homes[query_rows]),
                )
                bins = query_rows * len(SEARCH_RADII) + np.searchsorted(
                    SEARCH_RADII, min_reach
                )
                sums += np.bincount(
                    bins, batch["copies"].to_numpy()[linked][match_rows], len(sums)
                )
            yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums > 0]})

        partial_counts = vectors.mapInArrow(count_links, "place bigint, n double")
        return partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()

    # Batch the queries, since each task holds every query's distances to both codebooks in memory.
    for start in range(0, len(queries), 4096):
        hist = build_histogram(
            queries.take(np.arange(start, min(start + 4096, len(queries))))
        )
        counts.flat[start * len(SEARCH_RADII) + hist["place"].to_numpy()] = hist[
            "n"
        ].to_numpy()
    return counts


def _find_links_brute_force(
    queries: pa.Table, others: pa.RecordBatch, min_cosine: float
) -> np.ndarray:
    """Return the row index pairs of all links between two tables, found by brute force."""
    sides = [RaggedArray.of_lists(side["vector"]) for side in (queries, others)]
    pairs = [np.empty((2, 0), int)]
    for width in np.intersect1d(*(side.lengths for side in sides)):
        rows = [np.flatnonzero(side.lengths == width) for side in sides]
        left, right = (
            _to_unit_vectors(side.take(side_rows), width)
            for side, side_rows in zip(sides, rows)
        )
        matches = np.nonzero(left @ right.T >= min_cosine)
        pairs.append(
            np.stack([side_rows[idx] for side_rows, idx in zip(rows, matches)])
        )
    pairs = np.hstack(pairs)
    return pairs[
        :,
        queries["vec_id"].to_numpy()[pairs[0]] != others["vec_id"].to_numpy()[pairs[1]],
    ]


def _search(vectors: DataFrame, index: MultiIndex, min_cosine: float) -> DataFrame:
    """Partition each stripe's indexed and probing vectors into tiles and find links per tile."""
    index_columns = {
        "home": F.lit(None).cast("int"),
        "stops": F.lit(None).cast(PROBES_TYPE),
    }
    schema = vectors.withColumns(index_columns).schema
    indexed = settle(vectors.mapInArrow(lambda batches: index.assign(batches), schema))

    # The probe list grows with grid size and cluster density, so send it only to the home stripe.
    probes = indexed.select("*", F.inline("stops")).withColumns(
        {
            "stops": F.when(
                F.expr(f"stripe = home div {STRIPE_CELLS}"), F.col("stops")
            ),
            "stripe": F.xxhash64(F.size("vector"), "stripe"),
        }
    )
    is_home_stripe = F.col("stops").isNotNull()
    block_counts = probes.groupBy("stripe").agg(
        F.ceil(F.count_if(is_home_stripe) / TILE_RESIDENTS).alias("houses"),
        F.ceil(F.count("*") / (8 * TILE_RESIDENTS)).alias("parties"),
    )
    block_counts = settle(block_counts.filter("houses > 0"))

    # Pair every probe block with every index block. Indexed vectors also belong to a probe block.
    n_index_blocks = F.col("houses")
    n_probe_blocks = F.col("parties")
    index_block = F.pmod(F.xxhash64("first_id", F.lit("house")), n_index_blocks)
    probe_block = F.pmod(F.xxhash64("first_id", F.lit("party")), n_probe_blocks)
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_index_blocks - 1),
        lambda i: i * n_probe_blocks + probe_block,
    )
    index_tiles = F.when(
        is_home_stripe,
        F.sequence(
            index_block * n_probe_blocks, (index_block + 1) * n_probe_blocks - 1
        ),
    )
    tiled = lookup_join(
        probes, block_counts, ["stripe"], max_rows=block_counts.count()
    ).withColumn(
        "tile",
        F.explode(F.array_union(probe_tiles, F.coalesce(index_tiles, probe_tiles))),
    )
    tiled = tiled.select(
        *probes.columns,
        "tile",
        (
            is_home_stripe & (F.floor(F.col("tile") / n_probe_blocks) == index_block)
        ).alias("resides"),
        (F.col("tile") % n_probe_blocks == probe_block).alias("visits"),
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, ["stripe", "tile"]):
            yield _find_tile_links(tile.sort_by("first_id"), min_cosine)

    tiles = tiled.repartition(
        get_shuffle_partitions(vectors.sparkSession), "stripe", "tile"
    )
    return tiles.sortWithinPartitions("stripe", "tile").mapInArrow(
        compare_tiles, TILE_LINK_SCHEMA
    )


def _find_tile_links(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Return each linked vector's neighbour count and smallest connected id within a tile."""
    ids, copies, home_cells = (
        tile[name].to_numpy() for name in ("first_id", "copies", "home")
    )
    vectors = _rescale_vectors(lists_to_matrix(tile["vector"]))
    probes = tile["stops"].flatten()
    parent_rows = np.repeat(
        np.arange(len(ids)), tile["stops"].value_lengths().fill_null(0)
    )
    probe_keys = parent_rows * MAX_STRIPES + probes.field("stripe").to_numpy()
    probe_masks = probes.field("visited").to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for indexed, queries in _iter_cell_candidates(tile):
        linked = (
            vectors[queries]
            @ vectors[indexed].T
            / np.outer(norms[queries], norms[indexed])
        )
        linked = linked >= min_cosine
        queries = queries[linked.any(axis=1)]
        linked = linked[linked.any(axis=1)]

        # If two vectors probe each other's cells, count the pair only from the smaller id.
        stripes, stripe_idx = np.unique(
            home_cells[queries] // STRIPE_CELLS, return_inverse=True
        )
        keys = indexed * MAX_STRIPES + stripes[:, None]
        positions = np.searchsorted(probe_keys, keys).clip(max=len(probe_keys) - 1)
        bitmasks = np.where(probe_keys[positions] == keys, probe_masks[positions], 0)[
            stripe_idx
        ]
        is_mutual = (bitmasks >> (home_cells[queries, None] % STRIPE_CELLS)) & 1
        linked &= (queries[:, None] < indexed) | (is_mutual == 0)
        link_counts[queries] += linked @ copies[indexed]
        link_counts[indexed] += copies[queries] @ linked
        rows, columns = np.nonzero(linked)
        roots = _union_components(roots, queries[rows], indexed[columns])
    matched = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "first_id": ids[matched],
            "partners": link_counts[matched],
            "root": ids[roots[matched]],
        }
    )


def _iter_cell_candidates(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's indexed rows, paired with batches of the query rows that probe it."""
    home_cells = tile["home"].to_numpy()
    is_indexed = np.array(tile["resides"])
    probe_masks = tile["visited"].to_numpy() * np.array(tile["visits"])
    for cell in np.unique(home_cells[is_indexed]):
        indexed = np.flatnonzero(is_indexed & (home_cells == cell))
        queries = np.flatnonzero((probe_masks >> (cell % STRIPE_CELLS)) & 1)
        for start in range(0, len(queries), 256):
            yield indexed, queries[start : start + 256]


def _union_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each item's root, the smallest index in its component."""
    while (disjoint := roots[one] != roots[other]).any():
        one = roots[one[disjoint]]
        other = roots[other[disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two to avoid overflow without changing cosines."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _to_unit_vectors(vectors: RaggedArray, width: int) -> np.ndarray:
    """Pad or truncate the vectors to `width`, then L2-normalize them."""
    matrix = np.zeros((len(vectors.lengths), width))
    for row, vector in zip(matrix, vectors.rows()):
        row[: len(vector)] = vector[:width]
    matrix = _rescale_vectors(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_codes: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_codes, replace=False)]
    blocks = np.array_split(points, math.ceil(len(points) / 2048))
    for _ in range(10):
        nearest = np.concatenate(
            [_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sizes = np.bincount(nearest, minlength=n_codes)[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, column, n_codes) for column in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
