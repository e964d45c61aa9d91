import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flowsieve.llm import jobs, simhash
from flowsieve.sources.storage import create_small_table
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm import corpus


def reference_fingerprint(text, shingle_words):
    words = corpus.split_words(corpus.ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_links(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def reference_groups(rows, shingle_words=3, radius=2):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text, shingle_words) for _, text in rows]
    group_ids = corpus.component_ids(ids, reference_links(fingerprints, radius))
    return list(zip(ids, (f"{value:016x}" for value in fingerprints), group_ids))


def make_near_duplicates():
    original = corpus.random_text("original", 600)
    return [
        (i, f"{original} {corpus.random_text(i, i % 7)}".upper()) for i in range(40)
    ]


@pytest.mark.parametrize("shingle_words, radius", [(3, 2), (1, 5)])
def test_groups_match_all_pairs_reference(
    spark, in_small_pieces, shingle_words, radius
):
    rows = make_near_duplicates() + corpus.edge_case_documents()
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, rows))
    actual = collect_rows(simhash.group_near_duplicates(docs, shingle_words, radius))
    assert_same_rows(actual, reference_groups(rows, shingle_words, radius))


def test_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    groups_df = jobs.group_documents_by_simhash(spark, sample_dir)
    assert_same_rows(collect_rows(groups_df), reference_groups(rows))


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_tiling_skewed_shards_preserves_connected_components(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)
    rng = random.Random(1)
    # All fingerprints share their middle bits, so they map to the same shard.
    fingerprints = list(
        {rng.getrandbits(8) << 56 | rng.getrandbits(9) for _ in range(500)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes = create_small_table(spark, zip(signed), "node bigint")
    edges = simhash.build_fingerprint_edges(nodes, len(fingerprints), radius).collect()
    index_pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    expected = corpus.component_ids(fingerprints, reference_links(fingerprints, radius))
    assert corpus.component_ids(fingerprints, index_pairs) == expected


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, in_small_pieces):
    rows = make_near_duplicates() + corpus.edge_case_documents()
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    group_ids = {group_id for _, _, group_id in reference_groups(rows)}
    # Two different texts share doc_id 906.
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")), list(zip([*group_ids, 906]))
    )


def test_empty_table(spark):
    docs = corpus.create_documents(spark, [])
    assert simhash.group_near_duplicates(docs).count() == 0
