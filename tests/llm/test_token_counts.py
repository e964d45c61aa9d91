from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsieve.errors import InputError
from flowsieve.llm import jobs
from flowsieve.llm.byte_pairs import load_encoding
from flowsieve.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r'!1²aaé字😀\x1c\x85\xa0՘",
    *"s t re ve m ll d S <|endoftext|> <| ....".split(),
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def encoding(path):
    return load_encoding(Path(path).read_text())


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_counts_match_tokenizers_library(encoding, library_count, texts):
    counts = encoding.count_tokens(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert counts.tolist() == list(map(library_count, texts))


def test_edge_case_rows(spark, in_small_pieces, path, library_count):
    rows = [
        *corpus.edge_case_documents(),
        (1, "a" * 30_001),
        (2, "it's<|endoftext|> we'll  "),
    ]
    counts_df = count_tokens(
        corpus.with_clashing_columns(corpus.create_documents(spark, rows)), path
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(counts_df["doc_id", "n_bytes", "n_tokens"]), expected)
    assert collect_rows(count_tokens(corpus.create_documents(spark, []), path)) == []


def test_invalid_utf8_counts_as_replacement_character(spark, path, library_count):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(F.lit(b"a \xff b").cast("string").alias("text"))
    assert count_tokens(docs, path).select("n_tokens").first()[0] == library_count(
        "a � b"
    )


def test_sample_corpus(spark, sample_dir, library_count):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := library_count(row["text"]),
            n > 1024,
        )
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        collect_rows(jobs.count_document_tokens(spark, sample_dir)), expected
    )


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(InputError):
        load_encoding(Path(tokenizer_dir, "word_bpe_49k.json").read_text())
