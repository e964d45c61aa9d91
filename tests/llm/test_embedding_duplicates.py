import math
from itertools import combinations

import numpy as np
import pytest

from flowsieve.llm import embedding_duplicates, jobs
from flowsieve.llm.embedding_duplicates import group_similar_vectors
from flowsieve.llm.lattice import (
    NEIGHBOUR_STEPS,
    LatticeTables,
    nearest_e8,
    probes_cell,
)
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm import corpus

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_pairs_with_cosine(cosine, n_pairs, seed=0):
    planes = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_pairs, 64, 2))).Q
    return planes[..., 0], planes @ [cosine, math.sqrt(1 - cosine**2)]


def reference_groups(rows, threshold=0.98):
    normalized = {}
    for index, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            normalized[index] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (i, j)
        for i, j in combinations(normalized, 2)
        if normalized[i][0] == normalized[j][0]
        and normalized[i][1] @ normalized[j][1] >= threshold
    ]
    ids = [row[0] for row in rows]
    n_links = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return list(zip(ids, n_links, corpus.component_ids(ids, edges)))


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 5, (2000, 8))
    centres = nearest_e8(points)
    assert len(NEIGHBOUR_STEPS) == 240
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        np.ptp(centres % 1, axis=1) == 0
    ).all()
    assert ((points - centres) @ NEIGHBOUR_STEPS.T <= 1).all()


@pytest.mark.parametrize(
    "threshold, n_vectors", [(0.98, 10**3), (0.98, 10**10), (0.9, 10**5)]
)
def test_lsh_tables_reach_target_recall_across_dataset_sizes(threshold, n_vectors):
    tables = LatticeTables.calibrated(threshold, n_vectors, recall=0.99, seed=0)
    left, right = map(tables.cells, make_pairs_with_cosine(threshold, 1000, seed=5))
    assert (probes_cell(left, right) | probes_cell(right, left)).any(
        axis=1
    ).mean() > 0.97
    assert probes_cell(left, np.roll(right, 1, axis=0)).mean() < 0.002


def test_groups_match_all_pairs_reference(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MAX_TILE_COMPONENTS", 25 * 64)
    monkeypatch.setattr(embedding_duplicates, "PAIRS_PER_STRIP", 200)
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=16) + rng.normal(0, 0.12, (120, 16))
    arc = [[math.cos(step * 0.15), math.sin(step * 0.15)] for step in range(15)]
    vectors = [*dense_cluster.tolist(), *[dense_cluster[0].tolist()] * 60, *arc]
    rows = [(i, vector, int(i % 9 == 8)) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows += [(500 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (600, [1.0, 0.0], None),
        (601, [1.0, 0.0], None),
        (602, [1.0, 0.0, 0.0], 0),
    ]
    rows += [(None, [1e200, 0.0], 0), (603, [1e-200, 0.0], 0), rows[3]]
    embeddings = corpus.with_clashing_columns(
        corpus.create_documents(spark, rows, SCHEMA)
    )
    actual = group_similar_vectors(embeddings, within="label", recall=1 - 1e-7)
    assert_same_rows(collect_rows(actual), reference_groups(rows))


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.980001, 400),
            *make_pairs_with_cosine(0.979999, 400, seed=1),
        ]
    ).tolist()
    embeddings = corpus.create_documents(
        spark, [(i, vector, None) for i, vector in enumerate(vectors)], SCHEMA
    )
    n_links = [
        row.n_links
        for row in group_similar_vectors(embeddings).orderBy("vec_id").collect()
    ]
    assert (
        np.mean(n_links[:800]) > 0.99 and max(n_links) == 1 and not any(n_links[800:])
    )


def test_sample_embeddings(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "embeddings")]
    expected = [(*row, row[0] == row[2]) for row in reference_groups(rows)]
    assert_same_rows(collect_rows(jobs.group_embeddings(spark, sample_dir)), expected)


def test_empty_table(spark):
    assert (
        collect_rows(group_similar_vectors(corpus.create_documents(spark, [], SCHEMA)))
        == []
    )
