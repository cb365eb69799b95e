"""Secret detection tests. All keys, tokens and passwords are synthetic, not valid credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tallyhouse.llm.queries import secret_spans
from tallyhouse.llm.secrets import PATTERN_KINDS, find_secrets, redact_secrets
from tallyhouse.llm.secrets.structures import detect_private_key
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents, read_rows

random_bytes = random.Random(3).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes((len(content).bit_length() + 7) // 8)
    length_field = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + len(length_bytes)]) + length_bytes
    )
    return bytes([tag]) + length_field + content


def integers(*sizes):
    return [encode_der(2, random_bytes(size)) for size in sizes]


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)), encode_der(5))


RSA = encode_algorithm_identifier("2a864886f70d010101")
ED25519 = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *integers(257, 3, 256, 129, 129, 128, 128, 128)
)
KEYS = [
    ("rsa_key", RSA_KEY),
    ("dsa_key", encode_der(0x30, encode_der(2, b"\0"), *integers(65, 21, 64, 64, 20))),
    (
        "ec_key",
        encode_der(
            0x30,
            encode_der(2, b"\1"),
            encode_der(4, random_bytes(32)),
            encode_der(0xA0, encode_der(6, random_bytes(8))),
        ),
    ),
    ("pkcs8_key", encode_der(0x30, encode_der(2, b"\0"), RSA, encode_der(4, RSA_KEY))),
    (
        "pkcs8_key",
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            ED25519,
            encode_der(4, encode_der(4, random_bytes(32))),
        ),
    ),
    (
        "encrypted_key",
        encode_der(
            0x30,
            encode_algorithm_identifier("2a864886f70d01050d"),
            encode_der(4, random_bytes(1_232)),
        ),
    ),
    (
        "openssh_key",
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + (1).to_bytes(4)
        + encode_ssh_strings(
            encode_ssh_strings(b"ssh-ed25519", random_bytes(32)),
            b"1234" * 2 + encode_ssh_strings(b"ssh-ed25519", random_bytes(101)),
        ),
    ),
]
NON_SECRET_SAMPLES = [
    encode_der(0x30, RSA, encode_der(3, random_bytes(270))),
    encode_der(
        0x30, encode_der(0x30, *integers(9, 200)), RSA, encode_der(3, random_bytes(257))
    ),
    encode_der(0x30, *integers(257, 3)),
    RSA_KEY[:-30],
    RSA_KEY[:10] + bytes([RSA_KEY[10] ^ 1]) + RSA_KEY[11:],
    RSA_KEY[:7] + random_bytes(len(RSA_KEY)),
    b"openssh-key-v1\0" + random_bytes(300),
]


def format_key_variants(key):
    key_b64 = base64.b64encode(key).decode()
    pem_lines = [
        "-----BEGIN TEST KEY-----",
        *textwrap.wrap(key_b64, 64),
        "-----END TEST KEY-----",
    ]
    key_b64url = base64.urlsafe_b64encode(key).decode().rstrip("=")
    pem_variants = [
        separator.join(pem_lines) for separator in ("\n", "\r\n    ", "\\n", " ")
    ]
    return [
        key_b64,
        key_b64url,
        *pem_variants,
        key.hex(),
        key.hex(":").upper(),
        key.hex("\n", -30),
    ]


def token(header, signature_size):
    parts = (header.encode(), b'{"sub":"nobody"}', random_bytes(signature_size))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def scan_texts(spark, texts):
    rows = collect_by_id(find_secrets(make_documents(spark, texts)))
    return [
        [tuple(span.values()) for span in rows[i]["secrets"]] for i in range(len(texts))
    ]


def scan_confirmed_secrets(spark, texts):
    return [
        [s for s in spans if s[0] not in PATTERN_KINDS]
        for spans in scan_texts(spark, texts)
    ]


def plain_matches(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_full_key_span_in_every_format(spark):
    cases = [
        (kind, variant) for kind, key in KEYS for variant in format_key_variants(key)
    ]
    actual = scan_confirmed_secrets(
        spark, [f"😀 see {variant}\nand more words" for _, variant in cases]
    )
    assert actual == [[(kind, 6, 6 + len(variant))] for kind, variant in cases]


def test_detects_base64_encoded_pem_files(spark):
    def encode_pem_base64(*blobs):
        return base64.b64encode(
            "".join(f"{format_key_variants(b)[2]}\n" for b in blobs).encode()
        ).decode()

    cases = [(kind, encode_pem_base64(key)) for kind, key in KEYS]
    cases.append(("rsa_key", textwrap.fill(encode_pem_base64(RSA_KEY), 76)))
    actual = scan_confirmed_secrets(
        spark, [f"data: {value} or {value} and more" for _, value in cases]
    )
    locations = [(kind, (6, 10 + len(value)), len(value)) for kind, value in cases]
    assert actual == [
        [(kind, start, start + size) for start in starts]
        for kind, starts, size in locations
    ]
    assert not any(
        scan_confirmed_secrets(
            spark,
            [
                *map(encode_pem_base64, NON_SECRET_SAMPLES),
                encode_pem_base64(RSA_KEY)[:14] * 9_000,
            ],
        )
    )


def test_detects_key_after_certificate_at_any_base64_alignment(spark):
    prefixes = [
        format_key_variants(NON_SECRET_SAMPLES[1])[2] + "\n" * num_newlines
        for num_newlines in (1, 2, 3)
    ]
    texts = [
        base64.b64encode((prefix + format_key_variants(RSA_KEY)[2]).encode()).decode()
        for prefix in prefixes
    ]
    expected = [
        [("rsa_key", len(prefix) // 3 * 4, len(text))]
        for prefix, text in zip(prefixes, texts)
    ]
    assert scan_confirmed_secrets(spark, texts) == expected


def test_detects_keys_of_varying_lengths(spark):
    headers = (
        [encode_der(2, b"\1")],
        [encode_algorithm_identifier("2a864886f70d01050d")],
    )
    keys = [
        encode_der(0x30, *header, encode_der(4, random_bytes(size)))
        for header in headers
        for size in range(32, 300)
    ]
    texts = [
        text for key in keys for text in (base64.b64encode(key).decode(), key.hex())
    ]
    assert [spans[0][1:] for spans in scan_confirmed_secrets(spark, texts)] == [
        (0, len(t)) for t in texts
    ]


def test_ignores_public_corrupt_and_random_blobs(spark):
    texts = [
        f"{variant}."
        for blob in NON_SECRET_SAMPLES
        for variant in format_key_variants(blob)
    ]
    assert not any(scan_confirmed_secrets(spark, texts))


@pytest.mark.parametrize(
    "key", [key for _, key in KEYS], ids=[kind for kind, _ in KEYS]
)
def test_ignores_truncated_keys(key):
    assert not any(detect_private_key(key[:length]) for length in range(len(key)))


def test_jwt_requires_valid_header_matching_signature_length(spark):
    valid_tokens = [
        token('{"alg":"HS256","typ":"JWT"}', 32),
        token('{\n "alg": "RS256"}', 256),
    ]
    headers = (
        '{"alg":"HS512"}',
        '{"alg":"none"}',
        '{"alg":["HS256"]}',
        '{"alg":"HS256"',
    )
    invalid_tokens = [
        token(header, 32) for header in (*headers, '{"a":' + "[" * 20_000)
    ]
    actual = scan_confirmed_secrets(
        spark, [f"Bearer {text}." for text in valid_tokens + invalid_tokens]
    )
    assert actual == [[("signed_token", 7, 7 + len(text))] for text in valid_tokens] + [
        []
    ] * len(invalid_tokens)


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [*"=: \"'é😀\n", "Token", "toKen", "ſecret", "API_KEY", "passwd"]
    fragments += ["AKIA", "ABCD1234", "0a1b2c"]
    texts = [*EDGE_CASE_TEXTS, "token=token: abcdefg", "f" * 500_000]
    texts += [
        "".join(rng.choices(fragments, [1] * 14 + [6, 6], k=60)) for _ in range(2_000)
    ]
    expected = list(map(plain_matches, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERN_KINDS)
    assert scan_texts(spark, texts) == expected


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    text_with_secrets = (
        f"ä token = {'ab' * 20} and {json.dumps(format_key_variants(RSA_KEY)[2])} end"
    )
    docs_df = make_documents(spark, [text_with_secrets, *EDGE_CASE_TEXTS])
    redacted_df = docs_df.withColumn("text", redact_secrets(docs_df.text))
    texts = [row["text"] for _, row in sorted(collect_by_id(redacted_df).items())]
    assert texts == ['ä [REDACTED] and "[REDACTED]" end', *EDGE_CASE_TEXTS]


def test_handles_long_blobs_with_many_candidates_and_empty_tables(spark):
    assert (
        scan_confirmed_secrets(
            spark, ["30" * 50_000, "MII//w" * 20_000, "ey" * 50_000 + "."]
        )
        == [[]] * 3
    )
    assert scan_texts(spark, []) == []


def test_query_counts_and_hashes_pattern_spans(spark, medium_tables):
    rows = collect_by_id(secret_spans(spark, medium_tables))
    for doc in read_rows(medium_tables, "documents"):
        row, spans = rows[doc["doc_id"]], plain_matches(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind) for kind in PATTERN_KINDS
        )
    assert any(row["spans"] for row in rows.values())
