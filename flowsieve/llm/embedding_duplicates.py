"""Near-duplicate detection for embeddings, using lattice LSH and exact cosine verification.

Exact duplicates are first collapsed into one equivalence class. Classes are then bucketed by cell
key alone, so a vector is shuffled only to the cells where it collides with another. Large cells
are split into tiles, which tasks compare by matrix multiplication. Tasks emit a link count per
class and a spanning forest, never the pairs. A pair that collides in several hash tables is
counted only in the first.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.names import column
from flowsieve.llm.classes import with_component_id
from flowsieve.llm.lattice import LatticeTables
from flowsieve.operators.components import to_star_edges
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.partitioning import map_groups_in_batches
from flowsieve.sources.storage import materialize

# Split each cell into four tiles per side, subject to these limits on the size of a tile.
MIN_TILE_VECTORS = 128
MAX_TILE_COMPONENTS = 1024**2
PAIRS_PER_STRIP = 262_144

_CELL = ["scope", "table", "cell"]


def group_similar_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, `n_links` and `component_id` (the smallest id in its component).

    Two rows are linked if their double-precision cosine similarity is at least `threshold` and
    they match on the `within` column, if given. A pair exactly at the threshold is found with
    probability `recall`, more similar pairs with higher probability, and exact duplicates always.
    Pairs below the threshold are never linked.

    A row has no links if its `within` value is null, or if its vector is null, empty, zero or
    contains a null or non-finite element. Vectors of different dimensions are never linked.
    Duplicate rows link to each other, and each gets an output row. A null id is never chosen to
    represent a component. Other columns are ignored. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    vector = column(vector_column)
    label = column(within) if within else F.lit(0)
    scope = F.concat_ws(":", F.size(vector), label.cast("string"))
    digest = F.unhex(F.md5(F.concat(scope, vector.cast("string"))))
    df = df.select(
        column(id_column).alias("id"),
        F.when(label.isNotNull() & _is_valid_vector(vector), digest).alias("digest"),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    deduplicated = (
        df.where(F.isnotnull("digest"))
        .groupBy("digest", "scope", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"))
    )
    classes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    max_scope_size = (
        classes.groupBy("scope").count().select(F.max("count")).first()[0] or 0
    )
    tables = LatticeTables.calibrated(threshold, max_scope_size, recall, seed)
    edges = materialize(_verified_edges(classes, tables, threshold))

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    components = with_component_id(
        classes.drop("scope", "vector"), edges.select("node", "centre")
    )
    n_links = F.coalesce(
        F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0)), F.lit(0)
    )
    return (
        Lookup.build(components.join(degrees, "node", "left"), ["digest"], "n_copies")
        .attach(df.select("id", "digest"), spread_by=["id"], how="left")
        .select(
            F.col("id").alias(id_column),
            n_links.alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, and array_max and array_min ignore nulls.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = ~F.exists(vector, lambda element: element.isNull())
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _verified_edges(
    classes: DataFrame, tables: LatticeTables, threshold: float
) -> DataFrame:
    """Return star edges from `node` to `centre`, each with a partial `n_links` count."""
    entries = materialize(
        classes.select("node", "scope", "vector").mapInArrow(
            partial(_cell_entries, tables=tables),
            "node bigint, scope string, table int, cell bigint, is_home boolean",
        )
    )
    cells = (
        entries.groupBy(*_CELL)
        .agg(
            F.count("*").alias("n_visitors"), F.count_if("is_home").alias("n_residents")
        )
        .where((F.col("n_residents") > 0) & (F.col("n_visitors") > 1))
    )
    candidates = Lookup.build(cells, _CELL, "n_visitors").attach(
        entries, spread_by=["node"]
    )
    tiled = candidates.join(
        classes.select("node", "n_copies", "vector"), "node"
    ).select(*_CELL, "node", "n_copies", "vector", F.inline(_assign_tiles()))
    return map_groups_in_batches(
        tiled,
        [*_CELL, "tile_row", "tile_column"],
        partial(_verify_tiles, tables=tables, threshold=threshold),
        StructType.fromDDL("node bigint, centre bigint, n_links bigint"),
    )


def _assign_tiles() -> Column:
    """Assign each entry to tiles in its cell's grid.

    Every entry is replicated across one row as a query (`is_visitor`). An entry in its home cell
    is also replicated down one column as an indexed vector (`is_resident`).
    """
    target_size = F.greatest(F.col("n_visitors") / 4, F.lit(MIN_TILE_VECTORS))
    tile_size = F.least(
        target_size, MAX_TILE_COMPONENTS / F.greatest(F.size("vector"), F.lit(64))
    )
    n_rows, n_cols = (
        F.ceil(F.col(name) / tile_size) for name in ("n_visitors", "n_residents")
    )
    query_row = F.pmod(F.xxhash64("node"), n_rows)
    index_col = F.pmod(F.hash("node"), n_cols)

    def make_tile(row: Column, col: Column) -> Column:
        return F.struct(
            row.alias("tile_row"),
            col.alias("tile_column"),
            (row == query_row).alias("is_visitor"),
            (F.col("is_home") & (col == index_col)).alias("is_resident"),
        )

    row_tiles = F.transform(
        F.sequence(F.lit(0), n_cols - 1), lambda col: make_tile(query_row, col)
    )
    col_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda row: make_tile(row, index_col)
    )
    return F.concat(
        row_tiles, F.filter(col_tiles, lambda t: t["is_resident"] & ~t["is_visitor"])
    )


def _cell_entries(
    batches: Iterator[pa.RecordBatch], tables: LatticeTables
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        dims = input_batch["vector"].value_lengths().to_numpy()
        for batch in (input_batch.filter(dims == dim) for dim in np.unique(dims)):
            vectors, norms = _to_scaled_matrix(batch["vector"])
            cells = tables.cells(vectors / norms[:, None])
            row, table, probe = np.indices(cells.shape, np.int32).reshape(3, -1)
            node_columns = {name: batch[name].take(row) for name in ("node", "scope")}
            cell_columns = {
                "table": table,
                "cell": cells.ravel(),
                "is_home": probe == 0,
            }
            yield pa.record_batch(node_columns | cell_columns)


def _verify_tiles(
    entries: pa.Table, tiles: list[slice], tables: LatticeTables, threshold: float
) -> pa.Table:
    dims = entries["vector"].combine_chunks().value_lengths().to_numpy()
    edges = []
    for _, group in groupby(tiles, lambda tile: dims[tile.start]):
        group = list(group)
        start = group[0].start
        shifted = [slice(tile.start - start, tile.stop - start) for tile in group]
        edges.append(
            _compute_star_edges(
                entries[start : group[-1].stop], shifted, tables, threshold
            )
        )
    return pa.table(list(np.hstack(edges)), names=["node", "centre", "n_links"])


def _compute_star_edges(
    entries: pa.Table, tiles: list[slice], tables: LatticeTables, threshold: float
) -> np.ndarray:
    """Return a 3 x N array of nodes, centres and link counts for tiles of equal-length vectors."""
    vectors, norms = _to_scaled_matrix(entries["vector"].combine_chunks())
    nodes, n_copies, table = (
        entries[name].to_numpy() for name in ("node", "n_copies", "table")
    )
    _, first_idx, node_idx = np.unique(nodes, return_index=True, return_inverse=True)
    cells = tables.cells(vectors[first_idx] / norms[first_idx, None])
    # Encode the hashes as int32 codes, which are faster to compare.
    cells = (
        pd.factorize(cells.ravel())[0].astype(np.int32).reshape(cells.shape)[node_idx]
    )

    n_links = np.zeros(len(nodes), np.int64)
    centre = np.arange(len(nodes))
    role_masks = entries["is_visitor"].to_numpy(), entries["is_resident"].to_numpy()
    for tile in tiles:
        all_queries, indexed = (
            tile.start + np.flatnonzero(mask[tile]) for mask in role_masks
        )
        prefix = cells[:, : table[tile.start] + 1]
        indexed_vectors = vectors[indexed].T
        indexed_cells = _to_table_major(prefix[indexed])
        strip_size = PAIRS_PER_STRIP // (len(indexed) + 1) + 1
        for queries in np.split(
            all_queries, range(strip_size, len(all_queries), strip_size)
        ):
            cosines = (
                vectors[queries]
                @ indexed_vectors
                / np.outer(norms[queries], norms[indexed])
            )
            if (linked := cosines >= threshold).any():
                has_larger_id = nodes[queries, None] > nodes[indexed]
                linked &= _is_first_collision(
                    _to_table_major(prefix[queries]), indexed_cells, has_larger_id
                )
                n_links[queries] += np.einsum("vr,r->v", linked, n_copies[indexed])
                n_links[indexed] += np.einsum("vr,v->r", linked, n_copies[queries])
                _union_components(centre, tile, queries, indexed, linked)
    return np.stack([nodes, nodes[centre], n_links])[:, n_links > 0]


def _to_table_major(cells: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.moveaxis(cells, 0, -1))


def _is_first_collision(
    queries: np.ndarray, indexed: np.ndarray, has_larger_id: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that did not collide in any table before the last one given.

    Both cell arrays have shape (table, probe, vector). If two vectors probe each other's home
    cell, only the query with the larger node id counts. Self-pairs are excluded.
    """
    forward = queries[:-1, :, :, None] == indexed[:-1, :1, None, :]
    reverse = (queries[:, :1, :, None] == indexed[:, :, None, :]).any(axis=1)
    return (
        ~forward.any(axis=(0, 1))
        & ~reverse[:-1].any(axis=0)
        & (has_larger_id | ~reverse[-1])
    )


def _union_components(
    centre: np.ndarray,
    tile: slice,
    queries: np.ndarray,
    indexed: np.ndarray,
    linked: np.ndarray,
) -> None:
    """Union a tile's linked entries in place in `centre`, using one edge per entry per pass."""
    while (pending := linked & (centre[queries, None] != centre[indexed])).any():
        forward = np.column_stack([queries, indexed[pending.argmax(axis=1)]])[
            pending.any(axis=1)
        ]
        reverse = np.column_stack([indexed, queries[pending.argmax(axis=0)]])[
            pending.any(axis=0)
        ]
        old_roots, new_roots = to_star_edges(centre[np.vstack([forward, reverse])])
        centre[old_roots] = new_roots
        centre[tile] = centre[centre[tile]]


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a matrix and return it with its row norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.linalg.norm(matrix, axis=1)
