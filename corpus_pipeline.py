"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns,
regardless of their names. Empty input produces empty output, and long texts are evaluated without
truncation. Duplicate rows are treated identically, except that deduplication keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.mixing import repeat_copies
from flowsieve.llm.pseudonyms import pseudonymize_column
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.llm.toxicity import drop_toxic
from flowsieve.llm.words import word_count
from flowsieve.session import build_session
from flowsieve.sources.storage import scratch_path, materialize, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir), jobs.TOXIC_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Also deduplicates identical rows and texts with no words."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.SIMHASH_RADIUS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a `benchmark` item. Null and empty texts are kept."""
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, jobs.BENCHMARK_WINDOW)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in `text`. All rows are kept, and null texts remain null."""
    return docs.withColumn(
        "text",
        pseudonymize_column(F.col("text"), jobs.get_pseudonym_key(spark))["text"],
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents according to the mix plan, returning its columns and a `copy_no`.

    A null source is treated as a separate source, and a null text has size 0.
    """
    return repeat_copies(jobs.plan_mix(docs, word_count(F.col("text"))))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", replace_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        stage_dir = scratch_path(spark)
        with temporary_tables():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
