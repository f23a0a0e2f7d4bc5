"""All keys, tokens and passwords in these tests are synthetic, not real credentials."""

from __future__ import annotations

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm.key_formats import detect_private_key
from forgelens.llm.secret_scan import scan_secrets, secrets_in, span_list
from tests.llm.corpus import collect_by_id, documents, prose


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body).to_bytes(1 + (len(body) > 255), "big")
    return (
        bytes([tag])
        + (bytes([0x80 + len(size)]) if len(body) > 127 else b"")
        + size
        + body
    )


def encode_rsa_key(modulus: int) -> bytes:
    numbers = (0, modulus, 65537, 3**600, 2**521 - 1, 2**607 - 1, 5, 7, 11)
    return encode_der(
        0x30,
        *[encode_der(2, n.to_bytes(n.bit_length() // 8 + 1, "big")) for n in numbers],
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "pkcs1": encode_rsa_key((2**521 - 1) * (2**607 - 1)),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, bytes(range(32)))),
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, bytes(range(32))),
        encode_der(0xA0, encode_der(6, b"\x2b\x81")),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", bytes(32)), b"samesame" + bytes(64)
    ),
    "openpgp": b"\x94\x46\x04\0\0\0\0\x16" + bytes(range(64)),
}


def find_confirmed_secrets(text: str) -> list[tuple[str, str]]:
    return [(name, text[start:end]) for _, start, end, name in secrets_in(text) if name]


@pytest.mark.parametrize("name", KEYS)
def test_detects_keys_in_every_encoding_with_exact_spans(name):
    key_b64 = base64.b64encode(KEYS[name]).decode()
    wrapped = textwrap.wrap(key_b64, 64)
    pem = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"
    for encoded in (
        key_b64,
        "\n".join(wrapped),
        "\\n".join(wrapped),
        KEYS[name].hex(":").upper(),
    ):
        assert find_confirmed_secrets(f"é the key: {encoded} was lost") == [
            (name, encoded)
        ]
        assert find_confirmed_secrets(pem.format(encoded)) == [(name, encoded)]
    pem_b64 = base64.b64encode(pem.format(key_b64).encode()).decode()
    assert find_confirmed_secrets(f"tls.key: {pem_b64}") == [(name, pem_b64)]


@pytest.mark.parametrize("name", KEYS)
def test_confirms_key_after_any_prefix(name):
    key_b64 = base64.b64encode(KEYS[name]).decode()
    prefixes = ["-" * 44 + "\n", "encoded ", "key_", "f", "0x", "abc\n"]
    prefixes += ["Zq" * 20 + "x" * padding + "\n" for padding in range(4)]
    for encoded in (key_b64, "\n".join(textwrap.wrap(key_b64, 64)), KEYS[name].hex()):
        assert all(
            find_confirmed_secrets(prefix + encoded) == [(name, encoded)]
            for prefix in prefixes
        )


def test_confirms_all_consecutive_keys():
    names = ["pkcs8", "sec1", "pkcs1"]
    for encode in (bytes.hex, lambda key: base64.b64encode(key).decode().rstrip("=")):
        encoded_keys = [encode(KEYS[name]) for name in names]
        assert find_confirmed_secrets("\n".join(encoded_keys)) == list(
            zip(names, encoded_keys)
        )


def test_encoded_random_bytes_yield_no_confirmed_keys():
    noise = random.Random(0).randbytes(1 << 20)
    assert not find_confirmed_secrets(
        f"{base64.b64encode(noise).decode()} {noise.hex().upper()}"
    )


@pytest.mark.parametrize("name", KEYS)
def test_truncated_key_is_not_confirmed(name):
    assert not any(
        detect_private_key(KEYS[name][:length]) for length in range(len(KEYS[name]))
    )


def test_public_and_malformed_keys_are_not_confirmed():
    public_key = encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, bytes(33)))
    overlong_child = KEYS["pkcs8"].replace(b"\x04\x20", b"\x04\x21")
    for data in (
        public_key,
        encode_rsa_key(2**1000 + 1),
        overlong_child,
        bytes(range(256)),
    ):
        assert not find_confirmed_secrets(base64.b64encode(data).decode())


@given(
    st.sampled_from([b"", b"\x30", b"\x30\x82", b"\x95", b"openssh-key-v1\0"]),
    st.binary(),
)
def test_arbitrary_bytes_do_not_raise(prefix, payload):
    detect_private_key(prefix + payload)


@pytest.mark.parametrize(
    "header,size,found",
    [
        ({"alg": "HS256"}, 32, True),
        ({"alg": "RS256"}, 256, True),
        ({"alg": "HS256"}, 40, False),
    ]
    + [
        ({"alg": "none"}, 32, False),
        ({"alg": ["HS256"]}, 32, False),
        ({"typ": "JWT"}, 32, False),
    ],
)
def test_jwt_signature_length_must_match_algorithm(header, size, found):
    parts = (json.dumps(header).encode(), b'{"sub":"nobody"}', bytes(range(size)))
    token = ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )
    assert find_confirmed_secrets(f"Bearer {token}.") == (
        [(header["alg"], token)] if found else []
    )


TEXT_FRAGMENTS = [
    "token",
    "ToKen",
    "toKen",
    "api_key",
    "=",
    ": ",
    '"',
    "AKIA",
    "A1B2C3D4",
    "0af3" * 3,
    " ",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_patterns_match_reference_regexes(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (kind, *match.span(group), None)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert secrets_in(text) == sorted(expected, key=lambda finding: finding[1])


def test_scans_full_text_and_handles_edge_case_rows(spark):
    long_text = prose(0, 100000)
    key = KEYS["sec1"].hex(" ")
    rows = [
        (1, None),
        (2, ""),
        (3, "🙂 Token = '" + "ab12" * 6),
        (None, f"{long_text} AKIA{'X' * 16}"),
    ]
    scanned_df = scan_secrets(documents(spark, [*rows, rows[2], (4, key)]))
    assert scanned_df.count() == 6
    assert collect_by_id(
        scanned_df.withColumn("spans", span_list(scanned_df.secrets)), "spans"
    ) == {
        1: "",
        2: "",
        3: "assign:11:35,hex:11:35",
        4: f"private_key:0:{len(key)}",
        None: f"access:{len(long_text) + 1}:{len(long_text) + 21}",
    }
    assert not scan_secrets(documents(spark, [])).count()
