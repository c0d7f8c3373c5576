"""Test the keyword prefilter against a brute-force regex scan. All credentials are fake."""

import random
import re
import zlib
from hashlib import sha256

from jobloom.llm import queries
from jobloom.llm.secret_rules import BASE58, BASE62, BASE_RULES, CHECKSUM_RULES
from jobloom.llm.secret_scan import find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, corpus, collect_by_doc_id
from tests.support import records

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def slow_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in KINDS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, rules) -> list[list[tuple]]:
    spans_per_doc = collect_by_doc_id(
        find_secrets(corpus(spark, texts), rules), "secrets"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def encode_in_alphabet(value: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[value // base**exponent % base] for exponent in reversed(range(length))
    )


def test_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(9)
    parts = [
        "password",
        "PassWd",
        "secret",
        "toKen",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "p0ssw0",
    ]
    parts += [
        "=",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "é😀",
        "AKIA",
        "akia",
        "ABCDEF12",
        "0123abcd",
    ] * 2
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefghijklmnop",
        "x" * 10**6 + "ab" * 100_000,
    ]
    expected = list(map(slow_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(KINDS)
    assert scan(spark, texts, BASE_RULES) == expected


def test_checksum_rejects_single_character_errors(spark):
    body = "MadeUpForThisTest".ljust(30, "x")
    token = body + encode_in_alphabet(zlib.crc32(body.encode()), BASE62, 6)
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload_with_checksum = payload + sha256(sha256(payload).digest()).digest()[:4]
    secrets = {
        f"ghp_{token}": "github",
        f"npm_{token}": "npm",
        "4111111111111111": "card",
        "4111 1111 1111 1111": "card",
        "378282246310005": "card",
        encode_in_alphabet(
            int.from_bytes(payload_with_checksum), BASE58, 111
        ): "wallet",
    }
    actual = scan(spark, [f"é ({secret})" for secret in secrets], CHECKSUM_RULES)
    assert actual == [
        [(kind, 3, 3 + len(secret), 3)] for secret, kind in secrets.items()
    ]
    assert not any(
        scan(spark, [f"é ({secret[:-1]}7)" for secret in secrets], CHECKSUM_RULES)
    )
    assert not any(scan(spark, [f"9{secret}" for secret in secrets], CHECKSUM_RULES))


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    actual_by_id = {
        row["doc_id"]: row
        for row in records(queries.find_document_secrets(spark, sample_dir))
    }
    for document in sample_documents:
        row, spans = actual_by_id[document["doc_id"]], slow_spans(document["text"])
        serialized_spans = [":".join(map(str, span[:3])) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.startswith(tuple(KINDS))
        ] == serialized_spans
        for kind in KINDS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
