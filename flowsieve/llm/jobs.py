"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import mark_contamination
from flowsieve.llm.embedding_duplicates import group_similar_vectors
from flowsieve.llm.language_model import LanguageModel
from flowsieve.llm.mixing import Mixer
from flowsieve.llm.pseudonyms import pseudonymize
from flowsieve.llm.simhash import group_near_duplicates
from flowsieve.llm.substrings import remove_repeated_passages
from flowsieve.llm.token_counts import count_tokens
from flowsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from flowsieve.llm.toxicity_model import ToxicityModel
from flowsieve.llm.warc_reader import read_warc, resolve_revisits
from flowsieve.llm.warc_writer import payload_digest, write_warc
from flowsieve.llm.words import word_count
from flowsieve.operators.ordering import with_rank
from flowsieve.sources.storage import scratch_path, materialize
from flowsieve.sources.tables import table_path

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
TOXIC_SCORE = 0.7
BENCHMARK_WINDOW = 10
PASSAGE_WINDOW = 35
MIN_COSINE = 0.98
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# Spark redacts this config from its logs because the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.flowsieve.pseudonyms.secret"

logger = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report what was replaced."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def group_documents_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    n_sampled = (F.col("n_copies") * F.col("size")).alias("taken")
    return plan_mix(sizes, F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled,
        "source",
        "n_copies",
        "inclusion",
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` third's labels."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a model trained without the `held_out` tenth."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC, then read the archives back and summarize each page's record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_dir = output_dir or scratch_path(spark)
    write_warc(pages, warc_dir, min_revisit_bytes=0)
    records = read_warc(spark, warc_dir).select(
        F.col("page_id").cast(pages.schema["page_id"].dataType),
        "record_type",
        "record_id",
        "refers_to",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    records = materialize(records).withColumn("response", F.col("page_id"))
    return resolve_revisits(
        records, "response", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response")).alias("refers_to"),
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir), PASSAGE_WINDOW
    )
    # The pattern skips single spaces because they make up most of the whitespace.
    text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag each representative as `kept`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    groups = group_similar_vectors(embeddings, MIN_COSINE, within="label")
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    path = f"{tokenizer_dir or 'file:' + os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    token_counts = count_tokens(read_corpus_table(spark, data_dir), path)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination and a hash of the matching item ids."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key, or an insecure default suitable only for trial runs."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logger.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return "trial run"


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs`, holding out a third of the labels for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_in_fold(1, 3)))


def plan_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Plan the training mix, assigning weights round-robin to the sources in name order.

    Within a source, sampling is weighted by log size to prefer full documents over stubs.
    """
    mixer = Mixer(docs, size, preference=F.log1p(size))
    ranked_sources = with_rank(
        mixer.sources.select("source"), [F.asc_nulls_last("source")]
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("rank") - 1) % len(SOURCE_WEIGHTS)]
    return mixer.plan(
        ranked_sources.withColumn("weight", weight), MIX_SHARE, MAX_EPOCHS
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
