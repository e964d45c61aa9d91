import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.mixing import Mixer, repeat_copies
from flowsieve.llm.words import word_count
from flowsieve.sources.storage import create_small_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name in weights if scale * weights[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        source_rows, epochs = by_source[name], target / max(sizes[name], 1)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[name]}
        assert all(abs(row["n_copies"] - epochs) < 1 for row in source_rows)
        expected_size = sum(
            (int(epochs) + row["inclusion"]) * row["size"] for row in source_rows
        )
        assert expected_size == pytest.approx(target)
        sampled_size = sum(row["n_copies"] * row["size"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2


def test_sample_corpus_meets_targets_regardless_of_partitioning(
    spark, sample_dir, request
):
    rows = collect_rows(jobs.mix_sources(spark, sample_dir))
    assert_meets_targets(rows)
    request.getfixturevalue("like_a_cluster")
    assert_same_rows(collect_rows(jobs.mix_sources(spark, sample_dir)), rows)


def test_handles_edge_case_rows_and_skewed_source(spark, like_a_cluster):
    rng = random.Random(3)
    sources = rng.choices(["hot", "hot", "hot", "Zed", "ärger", "", None], k=300)
    rows = [
        (i, corpus.random_text(i, rng.randrange(200)), name)
        for i, name in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in corpus.edge_case_documents()] + [
        (999, None, "wordless")
    ]
    rows += [(500, "one row in many copies", "repeats")] * 200 + [
        (None, "a b c", "hot")
    ] * 3000
    docs = corpus.with_clashing_columns(corpus.create_documents(spark, rows, SCHEMA))
    plan = jobs.plan_mix(docs, word_count(F.col("text")))
    plan_rows = collect_rows(plan)
    sizes = [(doc_id, len(corpus.split_words(text))) for doc_id, text, _ in rows]
    assert_same_rows([(row["doc_id"], row["size"]) for row in plan_rows], sizes)
    assert_meets_targets(plan_rows)
    assert {row["rank"] for row in plan_rows} == {"extra"}
    copies = [
        (row["doc_id"], i + 1) for row in plan_rows for i in range(row["n_copies"])
    ]
    assert_same_rows(collect_rows(repeat_copies(plan)["doc_id", "copy_no"]), copies)


@pytest.mark.parametrize("share, chances", [(0.4, (0.2, 0.6)), (0.9, (0.8, 1.0))])
def test_sample_has_fixed_size_and_weighted_inclusion_probabilities(
    spark, share, chances
):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("only").alias("source")
    )
    mixer = Mixer(docs, F.lit(1), preference=1 + F.col("doc_id") % 2 * 2)
    weights = create_small_table(
        spark, [("only", 1), ("absent", 9)], "source string, weight int"
    )
    sample_counts = Counter(
        row["doc_id"] % 2
        for row in collect_rows(repeat_copies(mixer.plan(weights, share)))
    )
    assert sample_counts.total() == round(4000 * share)
    assert (sample_counts[0] / 2000, sample_counts[1] / 2000) == pytest.approx(
        chances, abs=0.03
    )


def test_empty_table(spark):
    assert (
        collect_rows(
            jobs.plan_mix(corpus.create_documents(spark, [], SCHEMA), F.lit(1))
        )
        == []
    )
