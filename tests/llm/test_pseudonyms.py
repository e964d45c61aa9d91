"""All names, numbers, dates and keys in these tests are synthetic or published examples."""

import re
from datetime import datetime
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.feistel import permute
from flowsieve.llm.pseudonyms import pseudonymize
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm import corpus

VALID_PII = {
    "email": ["Jo.Doe+7@mail.example.org", "jo.doe+7@mail.example.org"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["078-05-1120", "667-01-0001"],
    "phone": ["+1 (274) 555-0129", "274.555.0129", "+44 20 7946 0958"],
    "ip": ["192.0.2.17", "255.255.100.99"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "29 February 2024",
        "February 29, 2024",
    ],
}
PII_VALUES = [value for values in VALID_PII.values() for value in values]
NON_PII_VALUES = [
    "4111111111111112",
    "DE89370400440532013001",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "1066-10-14",
    "version 2.0, page 12345, x4111111111111111, @home",
]


def pseudonymize_texts(spark, texts, key="first key", **options):
    docs = corpus.create_documents(spark, enumerate(texts))
    return pseudonymize(docs, key, **options).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def pseudonym(spark):
    rows = pseudonymize_texts(spark, PII_VALUES)
    assert [row.replaced_kinds for row in rows] == [
        [kind] for kind in VALID_PII for _ in VALID_PII[kind]
    ]
    return {value: row.text for value, row in zip(PII_VALUES, rows)}


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    weighted = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def test_feistel_network_permutes_entire_domain(spark):
    number = F.col("id").cast("int")
    radices = F.lit([3, 1, 7, 10])
    plaintext = F.array(number % 3, F.lit(0), number % 7, number % 10)
    rows = (
        spark.range(210)
        .select(plaintext, permute(plaintext, radices, F.lit(""), "key"))
        .collect()
    )
    assert sorted(row[1] for row in rows) == sorted(row[0] for row in rows)
    assert sum(row[0] == row[1] for row in rows) < 8


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonym):
    def to_mask(value):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))

    assert all(pseudonym[value] != value for value in PII_VALUES)
    assert all(
        to_mask(pseudonym[value]) == to_mask(value)
        for value in PII_VALUES
        if "Feb" not in value
    )
    assert all(passes_luhn(pseudonym[card]) for card in VALID_PII["card"])
    assert all(ip_address(pseudonym[address]) for address in VALID_PII["ip"])
    for iban in (pseudonym[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    emails, cards, phones, dates = (
        [pseudonym[value] for value in VALID_PII[kind]]
        for kind in ("email", "card", "phone", "date")
    )
    assert emails[0].lower() == emails[1]
    assert cards[0] == extract_digits(cards[1])
    assert extract_digits(phones[0]) == "1" + extract_digits(phones[1])
    date_formats = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1


def test_pseudonyms_are_reversible_and_key_dependent(spark, pseudonym):
    assert [
        row.text for row in pseudonymize_texts(spark, pseudonym.values(), inverse=True)
    ] == PII_VALUES
    assert not {
        row.text for row in pseudonymize_texts(spark, PII_VALUES, "second key")
    } & {*pseudonym.values()}


def test_replaces_pii_in_place_and_preserves_other_text(spark, pseudonym):
    def build_text(transform):
        joined_pii = ", ".join(map(transform, PII_VALUES))
        phone, card, date = map(
            transform,
            (VALID_PII["phone"][0], VALID_PII["card"][0], VALID_PII["date"][0]),
        )
        return f"{corpus.random_text(1, 70_000)} 字 {joined_pii}.\n{NON_PII_VALUES} {phone} {card} {date}T10:00"

    non_pii_rows = [*corpus.edge_case_documents(), *enumerate(NON_PII_VALUES)]
    docs = corpus.with_clashing_columns(
        corpus.create_documents(spark, [(50, build_text(str)), *non_pii_rows])
    )
    actual = collect_rows(
        pseudonymize(docs, "first key")["doc_id", "text", "n_replaced"]
    )
    expected = [
        (50, build_text(pseudonym.get), len(PII_VALUES) + 3),
        *((*row, 0) for row in non_pii_rows),
    ]
    assert_same_rows(actual, expected)


def test_replaces_only_selected_pii_kinds(spark, pseudonym):
    (row,) = pseudonymize_texts(spark, ["192.0.2.17 on 2024-02-29"], kinds=["ip"])
    assert row.text == f"{pseudonym['192.0.2.17']} on 2024-02-29"
    assert pseudonymize_texts(spark, [], kinds=["ip"]) == []


def test_pseudonymizes_sample_corpus_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    result = jobs.pseudonymize_documents(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    output_by_id = {row["doc_id"]: row["text"] for row in collect_rows(result)}
    for row in read_table_rows(sample_dir, "documents"):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+", row["text"]
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", row["text"]))
        assert not any(value in output_by_id[row["doc_id"]] for value in pii_values)
        assert pii_values or output_by_id[row["doc_id"]] == row["text"]
