"""Tests that pseudonyms are format-preserving, consistent and reversible. All numbers, addresses and keys are fake."""

import re
from datetime import date, datetime

import pytest

from tapemart.llm import queries
from tapemart.llm.feistel import FeistelCipher
from tapemart.llm.pseudonyms import pseudonymise
from tests.compare import assert_same_rows
from tests.llm.samples import documents, get_query_plan

KEY = b"made-up test key"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.17"),
    ("date", "2020-02-29"),
    ("date", "25/12/1999"),
    ("email", "Jo.Doe42@mail.example.com"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("phone", "+33.1.99.00.67.89"),
    ("date", "15-03-1980"),
    ("date", "15-Mar-1980"),
]


def replaced(spark, texts, key=KEY, **options):
    return (
        pseudonymise(documents(spark, enumerate(texts)), key, **options)
        .orderBy("doc_id")
        .collect()
    )


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_permutes_any_range_and_is_invertible(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_replaces_each_value_with_valid_pseudonym_of_same_format(spark):
    rows = replaced(spark, [f"Sée 😀 {value}, please." for _, value in PII_VALUES])
    for (kind, value), row in zip(PII_VALUES, rows):
        [span] = row.spans
        assert (span.kind, shape(span.value)) == (
            kind,
            shape(value),
        ) and span.value != value
        assert (
            row.text == f"Sée 😀 {span.value}, please."
            and row.text[span.start : span.end] == span.value
        )

    card, _, _, iban, _, _, _, ip_address, iso_date, *_ = (
        row.spans[0].value for row in rows
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert (
        max(map(int, ip_address.split("."))) <= 255
        and 1900 <= date.fromisoformat(iso_date).year < 2100
    )


def test_equal_values_get_same_pseudonym_across_formats(spark):
    text = "4111111111111111 202-555-0143 2021-03-04 jo@example.com"
    reformatted_text = (
        "4111-1111-1111-1111, +1 (202) 555-0143, March 4, 2021, JO@Example.com"
    )
    first, second = (
        [span.value for span in row.spans]
        for row in replaced(spark, [text, reformatted_text])
    )
    assert first[0] == second[0].replace("-", "") and first[3] == second[3].lower()
    assert "1" + re.sub(r"\D", "", first[1]) == re.sub(r"\D", "", second[1])
    assert datetime.fromisoformat(first[2]) == datetime.strptime(second[2], "%B %d, %Y")
    assert replaced(spark, [text], b"another made-up key")[0].spans[0].value != first[0]


def test_iban_match_excludes_trailing_amount_or_word(spark):
    suffixes = ["", " 250 euros", " 2500 2021", " ASAP"]
    rows = replaced(spark, [f"BE68 5390 0754 7034{suffix}" for suffix in suffixes])
    [span] = rows[0].spans
    assert [(row.text, row.spans) for row in rows] == [
        (span.value + suffix, [span]) for suffix in suffixes
    ]


def test_date_pseudonyms_are_consistent_across_full_and_abbreviated_month_names(spark):
    def format_date_variants(day, month_format="%b"):
        return f"{day}; {day.day} {day:{month_format} %Y}; {day:{month_format}} {day.day}, {day.year}; {day:%B} {day.day} {day.year}"

    days = [
        date.fromordinal(date(1980, 1, 1).toordinal() + offset) for offset in range(366)
    ]
    for day, row in zip(
        days, replaced(spark, map(format_date_variants, days)), strict=True
    ):
        # "May" has no distinct abbreviation, so it is parsed as a full month name.
        expected = format_date_variants(
            date.fromisoformat(row.spans[0].value), "%B" if day.month == 5 else "%b"
        )
        assert row.text == expected and len(row.spans) == 4


def test_replaces_all_bearer_token_segments(spark):
    token = "madeUpHeader00000001.madeUpClaims00000002.madeUpSignature00003"
    [row] = replaced(spark, [f"Authorization: Bearer {token}. Next"])
    [span] = row.spans
    assert row.text == f"Authorization: Bearer {span.value}. Next" and shape(
        span.value
    ) == shape(token)
    assert set(span.value.split(".")).isdisjoint(token.split("."))


def test_fully_replaces_credentials_of_any_length(spark):
    # These credentials are fake test values.
    long_secrets = [
        "madeUp42" * 100,
        "madeUp42" * 5000,
        ".".join(["madeUp42" * 300] * 5),
    ]
    secrets = [*long_secrets, "hunter2", "letmein", "p@ss!w0rd", "4711"]
    texts = [f"password={secret}. Next" for secret in secrets]
    rows = replaced(spark, texts)
    for secret, row in zip(secrets, rows, strict=True):
        [span] = row.spans
        assert row.text == f"password={span.value}. Next" and shape(
            span.value
        ) == shape(secret)
        assert span.value != secret and "madeUp42" not in row.text
    assert [
        row.text for row in replaced(spark, [row.text for row in rows], reveal=True)
    ] == texts


def test_prose_and_other_pii_after_credential_keyword_are_not_classified_as_secrets(
    spark,
):
    # The card number and API key are fake test values.
    texts = [
        "token: 5",
        "password: required",
        "secret: 4111 1111 1111 1111",
        "password=4111 1111 1111 1111",
    ]
    rows = replaced(spark, [*texts, "api_key: abc123"])
    assert [[span.kind for span in row.spans] for row in rows] == [
        [],
        [],
        ["card"],
        ["card"],
        ["secret"],
    ]


def test_leaves_invalid_values_unchanged(spark):
    text = "4111111111111112 DE00370400440532013000 666-45-6789 300.1.2.3 1.2.3.4.5 2021-02-30 v4.0 1999 12,000 @home"
    [row] = replaced(spark, [text])
    assert (row.text, row.spans) == (text, [])


def test_card_match_excludes_preceding_number(spark):
    [row] = replaced(spark, ["since 2021 4111 1111 1111 1111"])
    assert [(span.kind, span.start) for span in row.spans] == [("card", 11)]


def test_edge_case_rows_round_trip_and_preserve_columns(spark):
    all_pii_text = (
        " ".join(value for _, value in PII_VALUES)
        + ' token = "0123456789abcdef0123456789abcdef"'
    )
    rows = [
        (1, None),
        (2, ""),
        (None, all_pii_text),
        *[(3, all_pii_text)] * 2,
        (4, "7" * 10**6 + " " + all_pii_text),
    ]
    docs = documents(spark, rows)
    pseudonymised = pseudonymise(docs.withColumn("spans", docs.doc_id), KEY)
    assert sorted(len(row.spans) for row in pseudonymised.collect()) == [
        0,
        0,
        16,
        16,
        16,
        16,
    ]
    assert_same_rows(pseudonymise(pseudonymised, KEY, reveal=True).drop("spans"), docs)
    assert replaced(spark, []) == []


def test_replaces_all_sample_corpus_emails_without_shuffle(spark, corpus):
    def collect_emails(docs):
        return {
            email
            for row in docs.collect()
            for email in re.findall(r"[a-z]+\.\d\d@[\w.]+\.com", row.text)
        }

    result = queries.pseudonyms(spark, corpus.folder)
    before = collect_emails(corpus.documents)
    after = collect_emails(result)
    assert len(before) == len(after) > 5 and not before & after
    assert (
        "Exchange" not in get_query_plan(result)
        and get_query_plan(result).count("ArrowEvalPython") == 1
    )
