"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled Hamming distance search.

A tile is an array of distinct fingerprints with the same popcount. Tiles are compared using XOR
and popcount. Tile pairs whose popcounts differ by more than the radius are pruned, since they
cannot contain a match.

Pruning alone leaves a third of all pairs, so tiles are built per shard to keep the work linear.
Fingerprints within radius r match on at least one of r + 1 bit blocks, so assigning each to one
shard per block misses no neighbours. Skewed shards are split into more tiles, never truncated.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowsieve.functions.names import column
from flowsieve.llm import ragged
from flowsieve.llm.classes import with_component_id
from flowsieve.llm.frames import Columns, text_bytes, make_text_udf
from flowsieve.llm.words import Words
from flowsieve.operators.components import to_star_edges
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.partitioning import repartition_by_keys
from flowsieve.sources.storage import materialize

BITS = 64
SHINGLE_SEED = 42
# Average number of fingerprints per shard. A tile holds at most about twice this many.
SHARD_SIZE = 8192
# Number of pairs compared per NumPy call, sized to fit in the CPU cache.
PAIRS_PER_STRIP = 65_536

_TILE_KEY = ("shard", "part", "population")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and near-duplicate group (`component_id`).

    Groups are the connected components of fingerprints within Hamming distance `radius`, labelled
    by their smallest non-null id, or null if all ids are null. A text shorter than a shingle is
    treated as one shingle. Null texts and texts with no words have fingerprint zero, so they share
    a group. Duplicate rows each produce an output row, and other columns are ignored. Texts are
    never truncated. Empty input returns an empty result.
    """
    fingerprint = _fingerprint(text_column, shingle_words)
    df = _with_component_id(
        docs.select(column(id_column).alias("id"), fingerprint), radius
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), BITS // 4, "0"))
    return df.select(
        F.col("id").alias(id_column),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the full row,
    and identical rows are deduplicated.
    """
    values = (column(name).cast("string") for name in docs.columns)
    row_hash = F.xxhash64(
        *(part for value in values for part in (value.isNull(), value))
    )
    row_key = ["id", "row_hash"]
    key_exprs = (column(id_column).alias("id"), row_hash.alias("row_hash"))
    df = _with_component_id(
        docs.select(*key_exprs, _fingerprint(text_column, shingle_words)), radius
    )
    df = materialize(df.groupBy("root", *row_key).agg(F.count("*").alias("n_copies")))

    sort_key = F.struct(F.isnull("id").alias("is_unnamed"), *row_key)
    groups = df.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("n_copies").alias("size")
    )
    groups = Lookup.build(groups.filter(F.col("size") > 1), ["root"], "size")
    is_canonical = F.col("first").eqNullSafe(sort_key)
    has_duplicates = F.col("n_copies") > 1
    # The lookup only needs the rows to drop and the few canonical rows with exact duplicates.
    duplicates = groups.attach(df, spread_by=row_key).filter(
        ~is_canonical | has_duplicates
    )
    duplicates = duplicates.select(*row_key, "n_copies", is_canonical.alias("stays"))
    duplicates = Lookup.build(
        duplicates, row_key, "n_copies", n_staying=F.count_if("stays")
    )

    # The lookup grows with the corpus, so it is never broadcast.
    docs = docs.select(*key_exprs, F.struct("*").alias("row"))
    docs = duplicates.attach(docs, spread_by=row_key, how="left", shuffle=True)
    deduplicated = docs.filter(F.isnull("stays"))
    if duplicates.measures["n_staying"]:
        deduplicated = deduplicated.union(docs.filter("stays").dropDuplicates(row_key))
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, n_fingerprints: int, radius: int
) -> DataFrame:
    """Build an edge list over the distinct fingerprints in `node`.

    The edges yield the same connected components as linking every pair within `radius`.
    """
    n_shards = n_fingerprints // SHARD_SIZE + 1
    sharded = fingerprints.select(
        "node", F.explode(_shards(n_shards, radius)).alias("shard")
    )
    shard_sizes = Lookup.build(sharded.groupBy("shard").count(), ["shard"], "count")
    n_parts = F.ceil(F.col("count") / (2 * SHARD_SIZE))
    tiles = materialize(
        shard_sizes.attach(sharded, spread_by=["node"])
        .groupBy(
            "shard",
            n_parts.alias("n_parts"),
            F.pmod(F.xxhash64("node"), n_parts).alias("part"),
            F.bit_count("node").alias("population"),
        )
        .agg(F.sort_array(F.collect_list("node")).alias("tile"))
    )
    # Pair each tile with itself and with later tiles in its shard whose popcount is within range.
    probes = (
        tiles.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn("first_part", F.when(F.col("gap") == 0, F.col("part")).otherwise(0))
        .select(
            "shard",
            F.explode(F.sequence("first_part", F.col("n_parts") - 1)).alias("part"),
            (F.col("population") + F.col("gap")).alias("population"),
            F.col("tile").alias("visitor"),
        )
    )
    pairs = repartition_by_keys(probes, *_TILE_KEY).join(
        repartition_by_keys(tiles, *_TILE_KEY), list(_TILE_KEY)
    )
    compare = partial(_compare_tiles, radius=radius)
    return pairs.select("visitor", "tile").mapInArrow(
        compare, "node bigint, neighbour bigint"
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash, setting the bits that are set in over half its shingle hashes."""
    words = Words(texts, lower=True)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = ragged.concat_ranges(words.bounds[:-1], n_shingles)
    shingles = words.phrases(starts, starts + np.repeat(shingle_sizes, n_shingles))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )

    # Building a histogram per byte takes an eighth of the work of counting each bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = ragged.segment_ids(n_shingles) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _fingerprint(text_column: str, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {"bits": compute_fingerprints(texts, shingle_words)}

    return make_text_udf(fingerprint_batch, "bits bigint")(text_bytes(text_column))[
        "bits"
    ].alias("node")


def _with_component_id(df: DataFrame, radius: int) -> DataFrame:
    """Add each row's connected component. Expects an `id` column and a fingerprint in `node`."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}")
    df = materialize(df)
    node_stats = df.groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_rows")
    )
    node_lookup = Lookup.build(node_stats, ["node"], "n_rows", n_classes=F.count("*"))
    edges = build_fingerprint_edges(
        node_lookup.table, node_lookup.measures["n_classes"], radius
    )
    component_lookup = node_lookup.extend(partial(with_component_id, links=edges))
    return component_lookup.attach(df, spread_by=["id"]).drop("n_rows")


def _shards(n_shards: int, radius: int) -> Column:
    """Return an array of shard ids, one per bit block of the fingerprint."""
    boundaries = [BITS * block_idx // (radius + 1) for block_idx in range(radius + 2)]
    shards = []
    for block_idx, (low, high) in enumerate(pairwise(boundaries)):
        block = F.shiftrightunsigned(
            F.shiftleft("node", BITS - high), BITS - high + low
        )
        shards.append(F.pmod(F.xxhash64(block), F.lit(n_shards)) + block_idx * n_shards)
    return F.array(*shards)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe, tile in zip(batch["visitor"], batch["tile"]):
            matches = _close_pairs(
                probe.values.to_numpy(), tile.values.to_numpy(), radius
            )
            if len(matches):
                yield pa.record_batch(
                    list(to_star_edges(matches)), names=["node", "neighbour"]
                )


def _close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return pairs of unequal fingerprints from two tiles within Hamming distance `radius`."""
    matches = []
    strip_rows = max(1, PAIRS_PER_STRIP // len(right))
    for start in range(0, len(left), strip_rows):
        distance = np.bitwise_count(
            (left[start : start + strip_rows, None] ^ right).view(np.uint64)
        )
        left_idx, right_idx = np.divmod(np.flatnonzero(distance <= radius), len(right))
        matches.append(np.column_stack([left[start + left_idx], right[right_idx]]))
    pairs = np.concatenate(matches)
    return pairs[pairs[:, 0] != pairs[:, 1]]
