"""Tests for credential detection and redaction. All credentials, hosts and names in this file are fake."""

import random

from readloom.llm.credentials import find_credentials, redact
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, random_prose

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_ACCESS_KEY = "madeUp0Key/madeUp1Key+madeUp2KeymadeUp3K"
HEX_TOKEN = "0123456789abcdef" * 2


def findings(spark, texts, **options):
    rows = (
        find_credentials(documents(spark, texts), **options)
        .orderBy("start", "rule")
        .collect()
    )
    return [
        [row for row in rows if row.doc_id == doc_id] for doc_id in range(len(texts))
    ]


def test_high_confidence_findings_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
        ACCESS_KEY_ID,
        HEX_TOKEN[:12],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        HEX_TOKEN[:23],
        HEX_TOKEN[:24],
        ACCESS_KEY_ID[:-1],
        f"secret: {ACCESS_KEY_ID}",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts.append(
        "".join(f"{random_prose(rng, 40)} token = '{HEX_TOKEN}' " for _ in range(5000))
    )
    for text, rows in zip(texts, findings(spark, texts)):
        assert [
            (row.kind, row.start, row.end) for row in rows if row.is_strong
        ] == brute_force.find_high_confidence_secrets(text)


def test_low_confidence_candidates_require_nearby_partner_in_same_scope(spark):
    cases = {
        SECRET_ACCESS_KEY: [],
        f"{ACCESS_KEY_ID} {SECRET_ACCESS_KEY}": [
            ("access", ACCESS_KEY_ID),
            ("opaque", SECRET_ACCESS_KEY),
        ],
        f"{SECRET_ACCESS_KEY}{' ' * 20}{ACCESS_KEY_ID}": [
            ("opaque", SECRET_ACCESS_KEY),
            ("access", ACCESS_KEY_ID),
        ],
        f"{ACCESS_KEY_ID}{' ' * 21}{SECRET_ACCESS_KEY}": [("access", ACCESS_KEY_ID)],
        f"{ACCESS_KEY_ID}\n \n{SECRET_ACCESS_KEY}": [("access", ACCESS_KEY_ID)],
        "user = kim\n[other]\npwd = a!b": [],
        "user = kim\npwd = a!b": [("account", "kim"), ("passphrase", "a!b")],
        "user = kim, host = db.example": [],
        f"https://example.org {SECRET_ACCESS_KEY}": [],
        f"é 192.0.2.1:80 {HEX_TOKEN}": [
            ("address", "192.0.2.1:80"),
            ("hex", HEX_TOKEN),
        ],
        "db://kim:a!b@db.example/x": [
            ("url_user", "kim"),
            ("url_password", "a!b"),
            ("url_host", "db.example"),
        ],
        "login: kim password: abcdefg": [("account", "kim"), ("assign", "abcdefg")],
    }
    for (text, expected), rows in zip(
        cases.items(), findings(spark, list(cases), reach=20)
    ):
        assert [(row.kind, text[row.start : row.end]) for row in rows] == expected, text
        reported = {(row.start, row.end, row.kind) for row in rows}
        assert all(
            tuple(partner) in reported for row in rows for partner in row.partners
        )


def test_redaction_replaces_only_detected_credentials(spark):
    filler = "😀é " * 700
    cases = [
        (
            f"{filler}token='{HEX_TOKEN}' {filler}{ACCESS_KEY_ID}",
            f"{filler}token='#' {filler}#",
        ),
        (HEX_TOKEN, "#"),
    ]
    cases += [(text, text) for text in EDGE_CASE_TEXTS]
    docs_df = documents(spark, [text for text, _ in cases])
    redacted_df = redact(docs_df, find_credentials(docs_df), "#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert index_by_doc_id(redacted_df) == index_by_doc_id(
        documents(spark, [text for _, text in cases])
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert (
        find_credentials(
            documents(spark, [(1, HEX_TOKEN), (1, HEX_TOKEN), (None, HEX_TOKEN)])
        ).count()
        == 1
    )
    assert find_credentials(documents(spark, [])).count() == 0
