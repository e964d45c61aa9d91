"""Format-preserving pseudonymization of PII in text, using only built-in Spark SQL functions.

A pseudonym depends only on the value and the key, so equal values map consistently across
documents, runs and formatting variants without a lookup table or a shuffle.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.names import column, quoted
from flowsieve.llm.feistel import let, permute
from flowsieve.llm.frames import with_struct_fields
from flowsieve.llm.personal_data import FORMATS, Format

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# Do not match inside a longer word or dotted number. A date may be followed by a time component.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = KINDS,
    text_column: str = "text",
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize valid values of the given `kinds`, adding `n_replaced` and `replaced_kinds`.

    Values that fail checksum, range or date validation are left unchanged, as is all other text.
    Anyone with the key can reverse the mapping with `inverse`. The key's digest appears in query
    plans, so treat those as secrets too. As in any permutation, a value may map to itself.

    Null and empty texts pass through unchanged. Rows are processed independently, regardless of
    length or duplicates. Existing columns with the same names as the added ones are overwritten.
    Empty input produces empty output.
    """
    result = pseudonymize_column(column(text_column), key, kinds, inverse)
    added = ["n_replaced", "replaced_kinds"]
    ddl = f"struct<{quoted(text_column)}: string, {added[0]}: bigint, {added[1]}: array<string>>"
    output_columns = [
        name for name in docs.columns if name.lower() not in added
    ] + added
    return with_struct_fields(docs, result.cast(ddl)).select(
        *map(column, output_columns)
    )


def pseudonymize_column(
    text: Column, key: str, kinds: Collection[str] = KINDS, inverse: bool = False
) -> Column:
    """Pseudonymize one column, returning a struct of `text`, `n_replaced` and `replaced_kinds`."""
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"Choose one or more kinds of {KINDS}")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    digest = hashlib.sha256(key.encode()).hexdigest()
    text = text.cast("string")

    def build_result(pseudonyms: Column) -> Column:
        gaps = F.split(text, pattern)
        parts = F.zip_with(
            gaps, pseudonyms, lambda gap, value: F.concat_ws("", gap, value["text"])
        )
        replaced = F.array_compact(pseudonyms["kind"])
        return F.struct(
            F.when(F.size(replaced) > 0, F.array_join(parts, ""))
            .otherwise(text)
            .alias("text"),
            F.size(replaced).cast("bigint").alias("n_replaced"),
            F.sort_array(F.array_distinct(replaced)).alias("replaced_kinds"),
        )

    # Most texts contain no digit or @, and this prefilter is much cheaper than the full regex.
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    candidates = F.when(text.rlike(r"[\d@]"), matches).otherwise(F.array())
    pseudonyms = F.transform(
        candidates, lambda x: _replacement(x, formats, digest, inverse)
    )
    return let(pseudonyms, build_result)


def _replacement(
    value: Column, formats: Sequence[Format], key: str, inverse: bool
) -> Column:
    """Return a struct of a candidate's replacement `text` and its `kind` (null if invalid)."""

    def apply_format(format_idx: Column) -> Column:
        def dispatch(func) -> Column:
            return F.coalesce(
                *(F.when(format_idx == i, func(f)) for i, f in enumerate(formats))
            )

        def build_replacement(parsed: Column) -> Column:
            kind = F.when(parsed.isNotNull(), dispatch(lambda fmt: fmt.kind))
            tweak = F.concat_ws(":", kind, parsed["kept"])
            digits = permute(parsed["digits"], parsed["radices"], tweak, key, inverse)
            text = let(
                digits,
                lambda permuted: dispatch(lambda fmt: fmt.write(value, permuted)),
            )
            text = F.when(parsed.isNotNull(), text).otherwise(value)
            return F.struct(text.alias("text"), kind.alias("kind"))

        return let(dispatch(lambda fmt: fmt.read(value)), build_replacement)

    match_indices = (
        F.when(value.rlike(f"^(?:{f.pattern})$"), i) for i, f in enumerate(formats)
    )
    return let(F.coalesce(*match_indices), apply_format)
