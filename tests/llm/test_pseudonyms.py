"""Test format-preserving, consistent, reversible pseudonymization. Keys and PII are synthetic."""

import hmac
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tickengine.llm.feistel import hmac_sha256, permute
from tickengine.llm.jobs import get_pseudonym_key, pseudonymized_documents
from tickengine.llm.pseudonyms import (
    pseudonymize,
    pseudonymize_text,
    depseudonymize_text,
)

KEY = b"made up for the test"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
    "ssn": ["078-05-1120", "665-01-0001", "667-99-9999"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+49 30 901820"],
    "ipv4": ["192.0.2.1", "255.255.255.255"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "29 February 1984",
        "February 29, 1984",
    ],
    "email": [
        "jo.doe+7@mail.example.com",
        "JO.DOE+7@MAIL.EXAMPLE.COM",
        "éäß.jö12@example.org",
    ],
}
NON_PII_VALUES = [
    *[
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "GB83WEST12345698765432",
    ],
    *[
        "666-05-1120",
        "900-05-1120",
        "078-00-1120",
        "+49 30",
        "192.0.2.256",
        "1.2.3.4.5",
    ],
    *[
        "1985-02-29",
        "2024-13-01",
        "0000-00-00",
        "1899-12-31",
        "2100-01-01",
        "31 April 2020",
    ],
    *[
        "31.04.2020",
        "13/13/2020",
        "February 30, 1984",
        "10.10.1582",
        "me@home",
        "9" * 100_000,
    ],
]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def get_format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-zà-þ]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(text: str) -> bool:
    digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(sum(divmod(digit, 10)) for digit in digits) % 10 == 0


@pytest.fixture(scope="module")
def outcome(spark) -> dict:
    """Map each input text to its pseudonymized row.

    ``restored`` holds the depseudonymized text, and ``another`` the output for a different key.
    """
    values = [value for kind_values in PII_VALUES.values() for value in kind_values]
    texts = [
        *values,
        *NON_PII_VALUES,
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 50_000)} ({'; '.join(values * 2)}).",
    ]
    documents = with_extra_columns(
        create_documents_df(spark, texts * 2), "kinds", "N_REPLACED"
    )
    pseudonymized_df = pseudonymize(
        documents.withColumn("another", pseudonymize_text(F.col("text"), b"2")), KEY
    )
    rows = collect_dicts(
        pseudonymized_df.withColumn("restored", depseudonymize_text(F.col("text"), KEY))
    )
    assert [row["text"] for row in rows] == [
        row["text"] for row in rows[: len(texts)]
    ] * 2
    return dict(zip(texts, rows, strict=False))


def get_pseudonyms(rows_by_text: dict, kind: str) -> list[str]:
    return [rows_by_text[value]["text"] for value in PII_VALUES[kind]]


@pytest.mark.parametrize("kind", PII_VALUES)
def test_pseudonyms_preserve_format_and_depend_on_key(outcome, kind):
    for value in PII_VALUES[kind]:
        row = outcome[value]
        assert (row["kinds"], row["n_replaced"]) == ([kind], 1)
        assert len({value, row["text"], row["another"]}) == 3
        assert kind in ("ipv4", "date") or get_format_mask(
            row["text"]
        ) == get_format_mask(value)


def test_pseudonyms_pass_format_validation(outcome):
    assert all(map(passes_luhn, get_pseudonyms(outcome, "card")))
    for iban in get_pseudonyms(outcome, "iban"):
        rearranged_iban = (iban[4:] + iban[:4]).replace(" ", "")
        assert (
            int("".join(str(int(character, 36)) for character in rearranged_iban)) % 97
            == 1
        )
    assert all(
        int(octet) < 256
        for address in get_pseudonyms(outcome, "ipv4")
        for octet in address.split(".")
    )


def test_pseudonyms_are_consistent_across_formats_and_documents(outcome):
    assert (
        len({extract_digits(card) for card in get_pseudonyms(outcome, "card")[:3]}) == 1
    )
    assert (
        len(
            {
                extract_digits(phone)[-10:]
                for phone in get_pseudonyms(outcome, "phone")[:3]
            }
        )
        == 1
    )
    assert len({email.lower() for email in get_pseudonyms(outcome, "email")[:2]}) == 1
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    (parsed_date,) = set(
        map(datetime.strptime, get_pseudonyms(outcome, "date"), date_formats)
    )
    assert date(1900, 1, 1) <= parsed_date.date() <= date(2099, 12, 31)
    standalone_pseudonyms = [
        pseudonym for kind in PII_VALUES for pseudonym in get_pseudonyms(outcome, kind)
    ]
    assert (
        list(outcome.values())[-1]["text"]
        == f"{generate_text(1, 50_000)} ({'; '.join(standalone_pseudonyms * 2)})."
    )


def test_non_pii_text_is_unchanged(outcome):
    for text in NON_PII_VALUES + EDGE_CASE_TEXTS:
        row = outcome[text]
        assert (row["text"], row["n_replaced"], row["odd.name"]) == (text, 0, "own")


def test_depseudonymize_restores_original_text(outcome):
    assert all(row["restored"] == text for text, row in outcome.items())


def test_feistel_network_permutes_entire_domain(spark):
    digits = F.expr("array(id % 7, id DIV 7 % 10, 0, id DIV 70)")
    permuted_df = spark.range(210).select(
        permute(digits, F.lit([7, 10, 1, 3]), F.lit("t"), KEY)
    )
    permuted_values = [
        a + 7 * b + 999 * c + 70 * d for ((a, b, c, d),) in permuted_df.collect()
    ]
    assert sorted(permuted_values) == list(range(210))
    assert sum(value == i for i, value in enumerate(permuted_values)) < 8


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_round_function_matches_standard_hmac(spark, key):
    (actual,) = spark.range(1).select(hmac_sha256(key, F.lit("é|1"))).first()
    assert actual == hmac.new(key, "é|1".encode(), "sha256").hexdigest()


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert pseudonymize(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(create_documents_df(spark, []), b"")


def test_pseudonymizes_corpus_without_python_udfs_or_shuffle(spark, sample_dir, capsys):
    pseudonymized_df = pseudonymized_documents(spark, sample_dir)
    pseudonymized_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    rows = collect_dicts(
        pseudonymized_df.withColumn(
            "restored", depseudonymize_text(F.col("text"), get_pseudonym_key(spark))
        )
    )
    texts = [
        row["text"]
        for row in collect_dicts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ]
    assert [row["restored"] for row in rows] == texts
    for row, text in zip(rows, texts, strict=True):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert row["n_replaced"] == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
