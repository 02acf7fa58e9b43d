"""PII detection uses patterns, checksums and context to find matches and reject false positives.

All addresses and numbers here are synthetic or are published examples from the relevant standards.
"""

import random

from pyspark.sql.functions import col

from gatecast.llm.pii import IBAN_COUNTRIES_BY_LENGTH, redact, with_pii_spans
from tests.llm import brute_force, made_up

EXAMPLES = {
    "Write to 🙂 jo.doe+x@mail.example.org.": [("email", "jo.doe+x@mail.example.org")],
    "or jo [at] example [dot] org today": [("email", "jo [at] example [dot] org")],
    "from 192.0.2.44 but not 192.0.2.256": [("ip", "192.0.2.44")],
    "from 2001:db8::8a2e:370:7334 at 12:30:45": [("ip", "2001:db8::8a2e:370:7334")],
    "pay with 4111 1111 1111 1111, not 4111 1111 1111 1112": [
        ("card", "4111 1111 1111 1111")
    ],
    "card 4111111111111111 123": [("card", "4111111111111111")],
    "ring +44 20 7946 0958 or (202) 555-0143": [
        ("phone", "+44 20 7946 0958"),
        ("phone", "(202) 555-0143"),
    ],
    "GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "SSN 078-05-1120": [("ssn", "078-05-1120")],
    "invoice 078-05-1120": [],
    "Telefon 030 5550143": [("phone", "030 5550143")],
    "about 030 5550143 of them": [],
    "born 29.02.1980": [("birth_date", "29.02.1980")],
    "printed 29.02.1980": [],
    made_up.generate_prose(1, 300): [],
}


def test_detects_pii_examples_without_false_positives(spark):
    for row in with_pii_spans(
        made_up.make_enumerated_texts_df(spark, EXAMPLES)
    ).collect():
        actual = [(span.kind, row.text[span.start : span.end]) for span in row.pii]
        assert actual == EXAMPLES[row.text]


def test_detects_iban_for_every_country_regardless_of_trailing_text(spark):
    rng, ibans = random.Random(1), [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
    ]
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items():
        for country in countries.split():
            account = "".join(rng.choices("ABCDEFGH0123456789", k=length - 4))
            remainder = (
                int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
                % 97
            )
            iban = f"{country}{98 - remainder:02d}{account}"
            ibans += [
                iban,
                " ".join(iban[pos : pos + 4] for pos in range(0, length, 4)),
            ]
    suffixes = ("", " BIC", " EUR.", " SEPA", " 12")
    iban_by_text = {f"To {iban}{suffix}": iban for iban in ibans for suffix in suffixes}
    for row in with_pii_spans(
        made_up.make_enumerated_texts_df(spark, iban_by_text)
    ).collect():
        actual = [
            row.text[span.start : span.end] for span in row.pii if span.kind == "iban"
        ]
        assert actual == [iban_by_text[row.text]]


def test_context_words_adjust_the_score(spark):
    texts = ["version 192.0.2.44", "see 192.0.2.44", "server 192.0.2.44"]
    rows = (
        with_pii_spans(made_up.make_enumerated_texts_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.pii[0].score for row in rows] == [0.25, 0.6, 0.95]


def test_core_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [*"0123456789...  --+@@()aé🙂\n"]
    fragments += ["a@b.c", "1.2.3.4", "4111111111111111", "+1 202 555 01"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *EXAMPLES,
        *random_texts,
        "1.2.3.00000000000004 99999999999.1.1.1",
    ]
    for row in with_pii_spans(made_up.make_enumerated_texts_df(spark, texts)).collect():
        core_spans = [
            (span.kind, span.start, span.end) for span in row.pii if span.core
        ]
        assert core_spans == brute_force.find_core_pii_spans(row.text)


def test_handles_long_character_runs_and_many_spans(spark):
    n = 200_000
    runs = [
        "1" * n,
        "a" * n + "@",
        "1 " * n,
        "+1" + " " * n,
        "1." * n,
        "a@" * n,
        "a:" * n + "1",
    ]
    texts = [f"{run} ; jo@example.org" for run in runs] + ["é jo@example.org " * 5000]
    rows = (
        with_pii_spans(made_up.make_enumerated_texts_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    for row in rows:
        assert row.text[row.pii[-1].start : row.pii[-1].end] == "jo@example.org"
    assert len(rows[-1].pii) == 5000


def test_redacts_every_span_and_preserves_other_text(spark):
    expected = {
        "🙂 jo@example.org, 192.0.2.44 é": "🙂 [EMAIL], [IP] é",
        "x 4111111111111111@example.org y": "x [EMAIL] y",
        "\ufeffjo@example.org\ufeff": "\ufeff[EMAIL]\ufeff",
        "nothing here": "nothing here",
        None: "",
    }
    pii_df = with_pii_spans(made_up.make_enumerated_texts_df(spark, expected))
    assert dict(pii_df.select("text", redact("text", col("pii"))).collect()) == expected


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    docs_df = made_up.make_texts_df(
        spark, [(1, "jo@example.org"), (1, "jo@example.org"), (None, None)]
    )
    rows = with_pii_spans(
        made_up.with_extra_columns(docs_df, ["pii", "start", "kind"])
    ).collect()
    assert sorted(len(row.pii) for row in rows) == [0, 1, 1]
    assert made_up.extra_columns_unchanged(rows, ["start", "kind"])


def test_empty_input_returns_no_rows(spark):
    assert with_pii_spans(made_up.make_enumerated_texts_df(spark, [])).collect() == []
