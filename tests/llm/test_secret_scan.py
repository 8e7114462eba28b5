"""All keys, tokens and passwords here are synthetic test data from seeded random bytes, not real credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.key_formats import detect_private_key
from tagloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    leaked_secrets,
    redact_secrets,
    scan_secrets,
)
from tagloom.sources.tables import get_table_path
from tests.helpers import read_rows, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text

random_bytes = random.Random(11).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length_bytes = len(body).to_bytes(max(1, (len(body).bit_length() + 7) // 8))
    return (
        bytes([tag])
        + (
            length_bytes
            if len(body) < 128
            else bytes([128 + len(length_bytes)]) + length_bytes
        )
        + body
    )


def der_sequence(*parts: bytes) -> bytes:
    return encode_der(0x30, *parts)


def integers(version: int, *sizes: int) -> list[bytes]:
    return [
        encode_der(2, bytes([version])),
        *(encode_der(2, b"\1" + random_bytes(size)) for size in sizes),
    ]


def der_algorithm_identifier(oid: str) -> bytes:
    return der_sequence(encode_der(6, bytes.fromhex(oid)), encode_der(5))


def encode_ssh_strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def openssh_key(check_bytes: bytes) -> bytes:
    public_key = encode_ssh_strings(b"ssh-ed25519", random_bytes(32))
    header = (
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + (1).to_bytes(4)
    )
    return header + encode_ssh_strings(
        public_key,
        check_bytes + public_key + encode_ssh_strings(random_bytes(64), b"me"),
    )


def pgp_key(packet_tag: bytes) -> bytes:
    body = (
        b"\4"
        + random_bytes(4)
        + b"\1"
        + (1024).to_bytes(2)
        + b"\xff"
        + random_bytes(127)
        + b"\0\x11\1\0\1"
        + random_bytes(330)
    )
    return packet_tag + len(body).to_bytes(2) + body + b"\xcd\2me"


def encode_pem_body(data: bytes, line_end: str = "\n") -> str:
    return line_end.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def token(header: object, *parts: bytes) -> str:
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=")
        for part in (json.dumps(header).encode(), *parts)
    )


RSA_KEY = der_sequence(*integers(0, 128, 2, 128, 64, 64, 64, 64, 64))
RSA_ALGORITHM_ID = der_algorithm_identifier("2a864886f70d010101")
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": der_sequence(*integers(0, 128, 20, 128, 128, 20)),
    "ec_key": der_sequence(
        *integers(1),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, bytes.fromhex("2a8648ce3d030107"))),
    ),
    "pkcs8_key": der_sequence(*integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA_KEY)),
    "encrypted_key": der_sequence(
        der_algorithm_identifier("2a864886f70d01050d"), encode_der(4, random_bytes(640))
    ),
    "pkcs12_store": der_sequence(
        *integers(3),
        der_algorithm_identifier("2a864886f70d010701"),
        der_sequence(encode_der(4, random_bytes(900))),
    ),
    "openssh_key": openssh_key(b"same" * 2),
    "pgp_key": pgp_key(b"\x95"),
}
PUBLIC_KEY = der_sequence(
    RSA_ALGORITHM_ID, encode_der(3, b"\0", der_sequence(*integers(0, 128, 2)[1:]))
)
SIGNED_JWT = token(
    {"alg": "HS256", "typ": "JWT"}, b'{"sub":"nobody"}', random_bytes(32)
)


def confirmed(text: str) -> list[tuple[str, str]]:
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_secrets(text)
        if secret.kind not in PATTERN_KINDS
    ]


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, lowered)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", KEYS)
def test_finds_exact_key_span_in_each_encoding(kind):
    key = KEYS[kind]
    pem_bodies = [
        encode_pem_body(key, line_end)
        for line_end in ("", "\n", "\r\n    ", "\\n", " ")
    ]
    contexts = [
        ("", ""),
        ("é😀-----\\n", "\n-----"),
        (f"{'A' * 33}\n", " added words"),
        ("face ", " bead"),
    ]
    for encoded in (*pem_bodies, key.hex(), key.hex(":").upper(), key.hex("\n", -30)):
        for prefix, suffix in contexts:
            assert confirmed(prefix + encoded + suffix) == [(kind, encoded)]


@pytest.mark.parametrize(
    "data",
    [
        random_bytes(900),
        bytes(900),
        PUBLIC_KEY,
        der_sequence(
            der_sequence(*integers(2, 8), RSA_ALGORITHM_ID, PUBLIC_KEY),
            RSA_ALGORITHM_ID,
            encode_der(3, random_bytes(129)),
        ),
        RSA_KEY[:-1],
        RSA_KEY[:9] + bytes([RSA_KEY[9] + 1]) + RSA_KEY[10:],
        der_sequence(*integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA_KEY[:-1])),
        openssh_key(b"not same"),
        pgp_key(b"\x99"),
    ],
    ids="random zeros public certificate cut-off wrong-length wrong-inner-length wrong-checks public-pgp".split(),
)
def test_pem_armor_without_valid_private_key_is_not_confirmed(data):
    assert (
        confirmed(
            f"-----BEGIN PRIVATE KEY-----\n{encode_pem_body(data)}\n-----END PRIVATE KEY----- ({data.hex()})"
        )
        == []
    )


def test_finds_adjacent_and_double_encoded_keys():
    ec_hex = KEYS["ec_key"].hex()
    dsa_hex = KEYS["dsa_key"].hex()
    assert confirmed(f"{ec_hex}\n{dsa_hex}") == [
        ("ec_key", ec_hex),
        ("dsa_key", dsa_hex),
    ]
    double_encoded = encode_pem_body(
        f"-----BEGIN KEY-----\n{encode_pem_body(RSA_KEY)}\n-----END KEY-----\n".encode(),
        "",
    )
    assert confirmed(f'client-key-data: "{double_encoded}"') == [
        ("rsa_key", double_encoded)
    ]


def make_embedded_key_variants(key: bytes) -> list[str]:
    """Return the key as embedded in source code, comments, email and JSON, without leading or trailing syntax."""
    separators = [
        '\\n" +\n    "',
        '"\r\n  + "',
        "\\n'\n  b'",
        '\\n",\n "',
        "\\\n",
        "\n# ",
        "\n  // ",
        "\n * ",
        "\n> > ",
    ]
    hex_array = textwrap.fill(
        ", ".join(f"0x{byte:02X}" for byte in key), 72, subsequent_indent="  "
    )
    escaped = '"\n"'.join(textwrap.wrap("".join(f"\\x{byte:02x}" for byte in key), 16))
    return [
        *(encode_pem_body(key, sep) for sep in separators),
        encode_pem_body(key, "\\n").replace("/", "\\/"),
        hex_array[2:],
        escaped[2:],
    ]


def make_encrypted_pem(cipher: str, iv: bytes, body: bytes) -> str:
    return f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{iv.hex().upper()}\n\n{encode_pem_body(body)}\n-----END KEY-----"


def make_putty_file(public_key: bytes, private_key: bytes) -> str:
    return f"Public-Lines: 2\r\n{encode_pem_body(public_key)}\r\nPrivate-Lines: 1\r\n{encode_pem_body(private_key)}\r\nPrivate-MAC: 00"


def web_key(kty: str, crv: object = None, **sizes: int) -> str:
    key_params = {
        name: base64.urlsafe_b64encode(random_bytes(size)).decode().rstrip("=")
        for name, size in sizes.items()
    }
    return json.dumps({"kty": kty, "crv": crv, **key_params}, indent=1)


@pytest.mark.parametrize("kind", KEYS)
def test_embedded_key_has_same_fingerprint_as_raw_key(kind):
    for encoded in make_embedded_key_variants(KEYS[kind]):
        [secret] = [
            match
            for match in find_secrets(f'é = ("{encoded}");')
            if match.kind not in PATTERN_KINDS
        ]
        assert secret == (
            kind,
            6,
            6 + len(encoded),
            hashlib.sha256(KEYS[kind]).hexdigest(),
        )
    assert (
        confirmed(
            " | ".join(
                make_embedded_key_variants(PUBLIC_KEY)
                + make_embedded_key_variants(RSA_KEY[:-1])
            )
        )
        == []
    )


def test_encrypted_pem_must_match_declared_cipher():
    for cipher, block_size in [("AES-128-CBC", 16), ("DES-EDE3-CBC", 8)]:
        body = random_bytes(41 * block_size)
        assert confirmed(
            make_encrypted_pem(cipher, random_bytes(block_size), body)
        ) == [("encrypted_key", encode_pem_body(body))]
    invalid_cases = [
        ("AES-256-CBC", 8, 640),
        ("AES-256-CBC", 16, 641),
        ("AES-256-CBC", 16, 16),
        ("ROT-13", 16, 640),
    ]
    assert not any(
        confirmed(
            make_encrypted_pem(cipher, random_bytes(iv_size), random_bytes(body_size))
        )
        for cipher, iv_size, body_size in invalid_cases
    )


def test_validates_public_and_private_sections_of_putty_file():
    public_key = encode_ssh_strings(b"ssh-ed25519", random_bytes(32))
    for private_key in (encode_ssh_strings(random_bytes(32)), random_bytes(160)):
        assert confirmed(make_putty_file(public_key, private_key)) == [
            ("putty_key", encode_pem_body(private_key))
        ]
        assert (
            confirmed(
                make_putty_file(public_key[:-1], private_key)
                + make_putty_file(public_key, private_key[:-1])
            )
            == []
        )


def test_jwk_requires_private_parameter_of_valid_size():
    keys = [
        web_key("EC", "P-384", x=48, y=48, d=48),
        web_key("RSA", n=256, e=3, d=256),
        web_key("oct", k=16),
    ]
    non_secrets = [
        web_key("EC", "P-256", x=32, y=32),
        web_key("OKP", "Ed25519", x=32, d=8),
        web_key("EC", [], x=32, d=32),
    ]
    non_secrets += [
        web_key("RSA", n=256, e=3),
        web_key("RSA", n=256, d=6),
        web_key("oct", k=4),
        '{"kty": "oct", "k": 1}',
    ]
    assert confirmed(f'{{"keys": [{", ".join(non_secrets + keys)}, {{"kty"}}]}}') == [
        ("web_key", key) for key in keys
    ]


def test_finds_double_encoded_key_file_among_other_base64_blocks():
    double_encoded = encode_pem_body(
        f"# clé\n{encode_pem_body(RSA_KEY)}\n".encode().ljust(1000), ""
    )
    assert confirmed(
        f'["{encode_pem_body(random_bytes(48), "")}",\n "{double_encoded}"]'
    ) == [("rsa_key", double_encoded)]


def test_prefilter_accepts_every_key_format(spark):
    texts = [
        variant
        for kind in ("ec_key", "pgp_key")
        for variant in make_embedded_key_variants(KEYS[kind])
    ]
    texts += [
        web_key("oct", k=16),
        make_encrypted_pem("DES-CBC", random_bytes(8), random_bytes(48)),
    ]
    texts += [
        make_putty_file(
            encode_ssh_strings(b"ssh-ed25519", random_bytes(32)), random_bytes(48)
        )
    ]
    actual = dict(
        sorted_rows(
            scan_secrets(documents(spark, list(enumerate(texts)))).select(
                "doc_id", "secrets.kind"
            )
        )
    )
    assert all(map(confirmed, texts))
    assert actual == {
        doc_id: [secret.kind for secret in find_secrets(text)]
        for doc_id, text in enumerate(texts)
    }


def test_jwt_header_algorithm_must_match_signature():
    encrypted_jwt = token(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        random_bytes(12),
        random_bytes(40),
        random_bytes(16),
    )
    actual = confirmed(f"Bearer {SIGNED_JWT}.Next.one ({encrypted_jwt})")
    assert actual == [("signed_token", SIGNED_JWT), ("encrypted_token", encrypted_jwt)]
    headers = [
        {"alg": "RS256"},
        {"alg": "none"},
        {"typ": "no algorithm"},
        {"alg": ["HS256"]},
    ]
    invalid_tokens = [token(header, b"{}", random_bytes(32)) for header in headers]
    assert (
        confirmed(
            " ".join(
                [*invalid_tokens, SIGNED_JWT[:-4], "eyewitnessaccounts.example.org"]
            )
        )
        == []
    )


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 60),
    st.binary(max_size=3),
    st.integers(0, 999),
)
def test_corrupted_keys_do_not_crash_parsers(key, offset, replacement, length):
    data = (key[:offset] + replacement + key[offset + 1 :])[:length]
    assert (detect_private_key(memoryview(data)) or (None, 0))[1] <= len(data)


@pytest.mark.parametrize(
    "unit",
    [
        "30",
        "30:82:",
        "MIIE" * 16 + "\n",
        "eyJhbGciOiJIUzI1NiJ9.",
        "token  ",
        "eeey",
        "0x30, ",
        "\\",
        '"\n',
        "> ",
        " ",
    ]
    + [
        "\n",
        '{"kty"',
        "DEK-Info: AES,00 ",
        "Public-Lines: 1 a" + " " * 9999,
        "QUFB" * 16 + "\n",
        "33",
    ],
    ids=lambda unit: repr(unit[:20]),
)
def test_scans_long_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    assert confirmed(f"{unit * (300_000 // len(unit))}, {SIGNED_JWT}") == [
        ("signed_token", SIGNED_JWT)
    ]
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("tables", ["medium_dir", "tmp_path"])
def test_secret_spans_match_regex_reference(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    rng = random.Random(5)
    if tables == "tmp_path":
        parts = [
            "Token",
            "API_KEY",
            "apikey",
            "paſſwd",
            "to\N{KELVIN SIGN}en",
            "secret",
            "=",
            " : ",
            '"',
            "'",
        ]
        parts += ["😀", " ", "AKIA", "0123456", "abcdef012", "ABCDEFG", "\n"]
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(parts, k=30)) for _ in range(3000)),
        ]
        documents(spark, [*enumerate(texts), (40, texts[40])]).write.parquet(
            get_table_path(data_dir, "documents")
        )
    expected = []
    for row in read_rows(data_dir, "documents"):
        matches = reference_matches(row["text"] or "")
        serialized = ",".join(":".join(map(str, match)) for match in matches)
        counts = [sum(match[0] == kind for match in matches) for kind in PATTERN_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert any(row[1] for row in expected)
    assert sorted_rows(queries.secret_spans(spark, data_dir)) == sorted(expected)


def test_scans_redacts_and_aggregates_secrets(spark):
    long_text = random_text(1, 200_000)
    password_line = "password = 0123456789abcdef"
    rows = [
        (1, f"{long_text} ({encode_pem_body(RSA_KEY)})"),
        (2, RSA_KEY.hex(":")),
        (None, SIGNED_JWT),
        (4, None),
    ]
    docs = documents(spark, [*rows, *[(3, f"{password_line}, {password_line}!")] * 2])
    kinds = [
        doc_kinds
        for _, doc_kinds in sorted_rows(
            scan_secrets(docs).select("doc_id", "secrets.kind")
        )
    ]
    assert kinds == [
        ["signed_token"],
        ["rsa_key"],
        ["rsa_key"],
        *[["assign", "hex"] * 2] * 2,
        [],
    ]

    leaks = sorted_rows(leaked_secrets(docs).drop("fingerprint"))
    assert leaks == [
        ("assign", 2, 3),
        ("hex", 2, 3),
        ("rsa_key", 2, 1),
        ("signed_token", 1, None),
    ]
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.columns == docs.columns
    assert [row[1] for row in sorted_rows(redacted_df)] == [
        "#",
        f"{long_text} (#)",
        "#",
        "#, #!",
        "#, #!",
        None,
    ]
    assert sorted_rows(redact_secrets(docs, kinds=("access",))) == sorted_rows(docs)


def test_handles_empty_input(spark):
    for operator in (scan_secrets, leaked_secrets, redact_secrets):
        assert operator(documents(spark, [])).collect() == []
