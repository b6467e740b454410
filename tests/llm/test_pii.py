import re
from datetime import date, datetime

import pytest

from airlens.llm.feistel import FeistelCipher
from airlens.llm.pii import permute_text, pseudonymise, depseudonymise
from airlens.llm.queries import pseudonymised_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import records

# All personal data and secrets in this file are synthetic test data or published examples.
FORWARDS = FeistelCipher(b"made-up")
BACKWARDS = FeistelCipher(b"made-up", backwards=True)
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3400-000000-00009": "card",
    "9792020000000001": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "1984-02-29": "date",
    "02/28/1984": "date",
    "28/02/1984": "date",
    "28.02.1984": "date",
    "Jo.Doe+7@mail3.example.com": "email",
    "zoé@example.org": "email",
}
ALPHABETIC_SECRETS = {
    "use AKIA{} here": "MADEUPMADEUPMADE",
    "use ASIA{} here": "MADEUPMADEUPMADE",
    "use ghp_{} here": "madeupmadeupmadeup",
    "use Bearer {} here": "madeUpMadeUpMadeUp",
    "Authorization: Bearer {}": "madeupmadeupmadeup",
    'PASSWORD = "{}"': "madeupphrase",
    "token: '{}' as agreed": "madeupphrase",
    "password: {} as agreed": "madeupphrase",
    "?api_key={}&page=last": "madeupphrase",
    "secret: {}": "madeupphrase",
}
NON_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29"
)
NON_PII_TEXT += " 3.14159 v4.0. 12:30:45 @me"


def mask_word_chars(text: str) -> str:
    return re.sub(r"\w", "w", text)


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_cipher_is_invertible_permutation_for_any_domain_size(size):
    permuted = [FORWARDS.permute(number, size, "tweak") for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [BACKWARDS.permute(number, size, "tweak") for number in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"\U0001f600 see\n({value}), thanks."
    replaced, spans = permute_text(text, FORWARDS)
    assert spans == [(kind, 7, 7 + len(value))]
    assert value not in replaced and mask_word_chars(replaced) == mask_word_chars(text)
    assert permute_text(replaced, BACKWARDS) == (text, spans)
    assert permute_text(text, FeistelCipher(b"another"))[0] != replaced


def test_invalid_values_are_unchanged():
    assert permute_text(NON_PII_TEXT, FORWARDS) == (NON_PII_TEXT, [])


def test_labelled_secret_preserves_hex_format():
    replaced, spans = permute_text(
        'token = "0123456789abcdef0123" but token: something 1', FORWARDS
    )
    assert (
        re.fullmatch('token = "(?!0123)[0-9a-f]{20}" but token: something 1', replaced)
        and len(spans) == 1
    )


@pytest.mark.parametrize(
    "prefix, key",
    [
        ("AKIA", "MADEUP0123456789"),
        ("ghp_", "madeUp0123456789madeUp"),
        ("xoxb-", "0123456789-madeUp"),
        ("Bearer ", "madeUp0123456789.madeUpClaims.madeUpSignature"),
    ],
)
def test_detects_unlabelled_key_with_known_prefix(prefix, key):
    text = f"use {prefix}{key}. Not {prefix}short1, nor the Bearer responsibilities."
    replaced, spans = permute_text(text, FORWARDS)
    assert spans == [("secret", 4 + len(prefix), 4 + len(prefix + key))]
    assert not any(part in replaced for part in key.split(".")) and mask_word_chars(
        replaced
    ) == mask_word_chars(text)
    assert permute_text(replaced, BACKWARDS) == (text, spans)


@pytest.mark.parametrize("template, secret", ALPHABETIC_SECRETS.items())
def test_detects_secret_without_digits(template, secret):
    text = template.format(secret)
    start = template.index("{}")
    replaced, spans = permute_text(text, FORWARDS)
    assert spans == [("secret", start, start + len(secret))]
    assert secret not in replaced and mask_word_chars(replaced) == mask_word_chars(text)
    assert permute_text(replaced, BACKWARDS) == (text, spans)


@pytest.mark.parametrize(
    "template, secret",
    [
        ("token={} and on", "madeUp0123" * 500),
        ("Bearer {}", "madeUp0123" * 20_000),
        ("password: {}", "abcd1234!TailInClear$9"),
        ('password = "{}", user = "bob"', r"P@ssw0rd! with \" and spaces"),
        ("{{'secret': '{}'}}", "pin42"),
        ('api_key: "{}', "never-closed-0123"),
        ("postgres://bob:{}@db/main", "m@de:up!"),
    ],
    ids=range(7),
)
def test_replaces_entire_secret(template, secret):
    text = template.format(secret)
    replaced, spans = permute_text(text, FORWARDS)
    assert spans == [("secret", text.index(secret), text.index(secret) + len(secret))]
    pseudonym = replaced[slice(*spans[0][1:])]
    assert all(
        secret[i : i + 5] != pseudonym[i : i + 5]
        for i in (0, len(secret) // 2 - 2, len(secret) - 5)
    )
    assert permute_text(replaced, BACKWARDS) == (text, spans)


def test_repeated_labels_are_scanned_in_linear_time():
    for text in (
        "token=" * 30_000,
        "ASIA-" * 30_000,
        "://a:" * 30_000,
        'secret:"' * 30_000,
    ):
        assert len(permute_text(text, FORWARDS)[0]) == len(text)


def test_pseudonymise_scans_texts_without_digits(spark):
    texts = [
        f"first line\n{template.format(secret)}\nlast line"
        for template, secret in ALPHABETIC_SECRETS.items()
    ]
    rows = records(pseudonymise(documents(spark, texts), "made-up"), "doc_id")
    assert (
        sum(
            secret in row["text"]
            for row, secret in zip(rows, ALPHABETIC_SECRETS.values(), strict=True)
        )
        == 0
    )


@pytest.mark.parametrize(
    "text",
    [
        "The secret: patience and care",
        "token = tokenizer.take_next()",
        "ASIA-PACIFIC/MIDDLE-EAST",
    ],
)
def test_prose_and_function_calls_are_not_detected_as_secrets(text):
    assert permute_text(text, FORWARDS) == (text, [])


def test_nested_label_is_excluded_from_secret_span():
    text = "secret: db_password=madeupphrase"
    replaced, spans = permute_text(text, FORWARDS)
    assert spans == [("secret", 20, 32)] and permute_text(replaced, BACKWARDS) == (
        text,
        spans,
    )


def test_detects_pii_adjacent_to_numbers_and_symbols():
    text = "1234 4111 1111 1111 1111!! +1 (202) 555-0143 192.0.2.17### jo@example.org%%% 1984-02-29T10:00Z"
    assert [kind for kind, _, _ in permute_text(text, FORWARDS)[1]] == [
        "card",
        "phone",
        "ipv4",
        "email",
        "date",
    ]


def test_pseudonyms_are_consistent_across_formats():
    def get_permuted_digits(text: str) -> list[str]:
        return re.findall(r"\d+", permute_text(text, FORWARDS)[0])

    assert ["".join(get_permuted_digits("4111-1111-1111-1111"))] == get_permuted_digits(
        "4111111111111111"
    )
    assert get_permuted_digits("+1 (202) 555-0143")[1:] == get_permuted_digits(
        "202.555.0143"
    )
    assert list(map(int, get_permuted_digits("1984-02-03"))) == list(
        map(int, reversed(get_permuted_digits("3.2.1984")))
    )


def test_dates_with_month_names_match_iso_date_pseudonym():
    text = "1984-02-03, February 3, 1984 and 3 February 1984, but not 30 February 1984"
    replaced, spans = permute_text(text, FORWARDS)
    formats = ("%Y-%m-%d", "%B %d, %Y", "%d %B %Y")
    dates = {
        datetime.strptime(replaced[start:end], fmt)
        for (_, start, end), fmt in zip(spans, formats)
    }
    assert (len(dates), len(spans)) == (1, 3) and permute_text(replaced, BACKWARDS)[
        0
    ] == text != replaced


def test_dates_from_1900_to_2099_map_consistently_across_formats_and_round_trip():
    formats = "%Y-%m-%d, %d/%m/%Y, %m/%d/%Y, %d.%m.%Y"
    days = [
        date.fromordinal(ordinal)
        for ordinal in range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
    ]
    replaced = permute_text("\n".join(day.strftime(formats) for day in days), FORWARDS)[
        0
    ].split("\n")
    pseudonyms = [date.fromisoformat(line[:10]) for line in replaced]
    assert (
        replaced == [day.strftime(formats) for day in pseudonyms]
        and sorted(pseudonyms) == days != pseudonyms
    )
    restored = permute_text(
        "\n".join(f"{day:%d/%m/%Y}" for day in pseudonyms), BACKWARDS
    )[0]
    assert restored.split("\n") == [f"{day:%d/%m/%Y}" for day in days]


@pytest.mark.parametrize(
    "text", ["Feb 3, 1984", "Feb. 3rd 1984", "3rd February 1984", "3rd of Feb, 1984"]
)
def test_abbreviated_months_and_ordinal_days_match_iso_date_pseudonym(text):
    day = date.fromisoformat(permute_text("1984-02-03", FORWARDS)[0])
    replaced = permute_text(text, FORWARDS)[0]
    assert (
        re.findall(r"\d+", replaced) == [str(day.day), str(day.year)]
        and f"{day:%b}" in replaced
    )
    assert permute_text(replaced, BACKWARDS)[0].replace("ruary", "") == text.replace(
        "ruary", ""
    )


def test_dataframe_pseudonymisation_round_trips(spark):
    all_pii = ", ".join(PII_SAMPLES)
    texts = [
        *EDGE_CASE_TEXTS,
        all_pii,
        all_pii,
        "word " * 300_000 + all_pii,
        "1" * 200_000 + " a.b" * 50_000 + "@",
    ]
    pseudonymised_df = pseudonymise(
        with_clashing_columns(documents(spark, texts), "pii_spans"), "made-up"
    )
    rows = records(pseudonymised_df, "doc_id")
    assert [len(row["pii_spans"]) for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [
        len(PII_SAMPLES)
    ] * 3 + [0]
    assert (
        all_pii != rows[-4]["text"] == rows[-3]["text"] == rows[-2]["text"][1_500_000:]
    )
    assert [
        row["text"]
        for row in records(depseudonymise(pseudonymised_df, "made-up"), "doc_id")
    ] == texts


def test_pseudonymise_accepts_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymise(documents(spark, []), "made-up").isEmpty()
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), "")


def test_query_replaces_contact_details_and_preserves_text_outside_spans(
    spark, corpus_dir, corpus
):
    contact_pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    rows = records(pseudonymised_documents(spark, corpus_dir))
    assert len(rows) == len(corpus) and any(row["n_pseudonyms"] for row in rows)
    for row in rows:
        original, replaced = corpus[row["doc_id"]]["text"] or "", row["text"] or ""
        assert not [
            value for value in contact_pattern.findall(original) if value in replaced
        ]
        span_offsets = {
            i for span in row["pii_spans"] for i in range(span["start"], span["end"])
        }
        assert {
            i
            for i, pair in enumerate(zip(original, replaced, strict=True))
            if pair[0] != pair[1]
        } <= span_offsets
