"""Check the keyword scan against a brute-force regex search over the full text.

All credentials here are synthetic or are published test values.
"""

import base64
import hashlib
import random
import re
import string
import zlib

import pyarrow.parquet as pq

from courtcast.llm import checksums, queries
from courtcast.llm.secrets import GENERIC_SECRET_RULES, find_secrets, redact_secrets
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_sentence

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
GENERIC_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_generic_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in GENERIC_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def test_sample_documents_match_brute_force(spark, data_root):
    expected = []
    for doc in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        spans = find_generic_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in GENERIC_RULES]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows(
        queries.secret_spans(spark, str(data_root / "sf0.01")).drop("spans"), expected
    )


def test_fuzzed_keywords_and_edge_cases_match_brute_force(spark, many_tasks):
    fragments = [
        "token",
        "secretoken",
        "PassWd",
        "api_KEY",
        "ſecret",
        "toKen",
        "AKIA",
        "akia",
    ]
    fragments += [
        "=",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "é😀",
        "ABCDEF01",
        "deadbeef",
        "0123456789ab" * 2,
        "x",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=i % 40)) for i in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{random_sentence(200_000, 0)} token=abcdef",
        "f" * 300_000,
        "AKIA" * 50_000,
    ]
    rows = [*enumerate(texts), (39, texts[39]), (None, texts[79])]
    secrets_df = find_secrets(make_documents_df(spark, rows), GENERIC_SECRET_RULES)
    spans_df = secrets_df.selectExpr("doc_id", "posexplode(secrets)")
    expected = [
        (doc_id, pos, *span)
        for doc_id, text in rows
        for pos, span in enumerate(find_generic_spans(text))
    ]
    assert_rows(spans_df.select("doc_id", "pos", "col.*"), expected)


def test_known_formats_require_valid_checksum(spark):
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body = "MadeUpForThisTest" + "x" * 13
    wallet = bytes.fromhex("0488ade4") + bytes(74)
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    fake_secrets = {
        "service_token": f"ghp_{body}{encode_in_base(zlib.crc32(body.encode()), base62, 6)}",
        "card": "4111 1111 1111 1111",
        "wallet_key": encode_in_base(
            int.from_bytes(wallet), re.sub("[0IOl]", "", base62), 111
        ),
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "web_token": f"{header}.e30.{'x' * 20}",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END PRIVATE KEY-----",
    }
    rows, expected = [], []
    for doc_id, (kind, secret) in enumerate(fake_secrets.items()):
        corrupt_pos = 20 if kind == "age_key" else 6
        rows += [
            (doc_id, f"é {secret}."),
            (-1, f"é {secret[:corrupt_pos]}7{secret[corrupt_pos + 1 :]}."),
        ]
        expected.append((doc_id, kind, 2, 2 + len(secret)))
    secrets_df = find_secrets(make_documents_df(spark, rows))
    assert_rows(secrets_df.selectExpr("doc_id", "inline(secrets)"), expected)
    assert checksums.is_valid_bech32(b"A12UEL5L") and not checksums.is_valid_bech32(
        b"A12UEL5M"
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (-1, f"é token = '{'a1' * 20}' and {'0' * 24}"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(-1, "é [REDACTED]' and [REDACTED]"), *rows[1:]]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
