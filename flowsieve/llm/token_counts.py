"""Exact byte-level BPE token counts, computed in a single pass without a shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.names import column
from flowsieve.llm.byte_pairs import load_encoding
from flowsieve.llm.frames import (
    Columns,
    PortableBroadcast,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from flowsieve.sources import filesystem


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching the `tokenizers` library for the given JSON file.

    The file can be on any Spark-readable file system; executors do not need a local copy. No prefix
    or suffix is added to a text, and a special token that appears in it counts as a single token.

    Both counts are 0 for null and empty texts. Each row is counted independently, without
    truncation. Invalid UTF-8 is counted as U+FFFD. Existing `n_bytes` and `n_tokens` columns are
    overwritten. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    encoding = PortableBroadcast(
        spark, load_encoding(filesystem.read_text(spark, tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts).fill_null(0),
            "n_tokens": encoding.value.count_tokens(texts),
        }

    valid_utf8 = text_bytes(F.make_valid_utf8(column(text_column).cast("string")))
    return with_struct_fields(
        docs, make_text_udf(count_batch, "n_bytes bigint, n_tokens bigint")(valid_utf8)
    )
