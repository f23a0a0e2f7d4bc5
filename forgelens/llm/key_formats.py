"""Detect private keys and signed tokens by validating their decoded structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_BITS = 0x03
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16

# OID prefixes for PKCS #5 and PKCS #12 password-based encryption.
_PASSWORD_ENCRYPTION = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_SSH_KEY_TYPES = (b"ssh-", b"ecdsa-", b"sk-")

# OpenPGP secret key packet tags and public-key algorithm IDs.
_PGP_SECRET_TAGS = (5, 7)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature lengths, in bytes, for each JSON Web Signature algorithm.
_RSA_SIZES = range(128, 1025)
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{scheme}{bits}": _RSA_SIZES
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

# Matches candidate key offsets: a DER sequence starting with a version or a nested sequence, the
# OpenSSH magic bytes, or the header and version of an OpenPGP secret key packet.
KEY_START = re.compile(
    rb"(?=\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...)(?:\x02\x01[\x00\x01]|\x30)|openssh-key-v1"
    rb"|[\x94-\x96\x9c-\x9e\xc5\xc7].{1,5}[\x04-\x06])",
    re.DOTALL,
)

Element = tuple[int, bytes]


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes on failure."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_")
    except binascii.Error:
        return b""


def _read_der_element(data: bytes, at: int) -> tuple[int, int, int]:
    """Return the tag, content start and content end of the DER element at offset ``at``."""
    if at + 2 > len(data):
        raise ValueError("cut header")
    tag = data[at]
    length = data[at + 1]
    start = at + 2
    if length & 0x80:
        size = length & 0x7F
        length = int.from_bytes(data[start : start + size], "big")
        start = start + size
        if not 1 <= size <= 4 or length < 0x80:
            raise ValueError("not a shortest definite length")
    if start + length > len(data):
        raise ValueError("longer than what holds it")
    return tag, start, start + length


def _read_der_children(data: bytes, depth: int = 0) -> list[Element]:
    """Parse DER elements, recursively checking that they fill their container exactly."""
    if depth > _MAX_DEPTH:
        raise ValueError("nested too deeply")
    children, at = [], 0
    while at < len(data):
        tag, start, at = _read_der_element(data, at)
        if tag & _CONSTRUCTED:
            _read_der_children(data[start:at], depth + 1)
        children.append((tag, data[start:at]))
    return children


def _der_key_format(fields: list[Element]) -> str | None:
    tags = [tag for tag, _ in fields]
    version = fields[0][1] if tags[:1] == [_INTEGER] else None
    if version in (b"\0", b"\1") and tags[:9] == [_INTEGER] * 9:
        modulus, p, q = (int.from_bytes(fields[index][1], "big") for index in (1, 4, 5))
        return "pkcs1" if min(p, q) > 1 and modulus % p == modulus % q == 0 else None
    if version == b"\0" and tags == [_INTEGER] * 6 and len(fields[1][1]) >= 64:
        return "dsa"
    if version == b"\1" and tags[1:2] == [_OCTETS] and 20 <= len(fields[1][1]) <= 66:
        return "sec1" if set(tags[2:]) <= {0xA0, 0xA1} else None
    if version in (b"\0", b"\1") and tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = _read_der_children(fields[1][1])
        inner = _read_der_children(fields[2][1])
        return (
            "pkcs8"
            if algorithm and algorithm[0][0] == _OBJECT_ID and len(inner) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and (algorithm := _read_der_children(fields[0][1])):
        tag, oid = algorithm[0]
        if tag == _OBJECT_ID and oid.startswith(_PASSWORD_ENCRYPTION):
            return "encrypted_pkcs8"
    return None


def _parse_der_key(data: bytes, at: int) -> tuple[str | None, int]:
    tag, start, end = _read_der_element(data, at)
    return (
        _der_key_format(_read_der_children(data[start:end]))
        if tag == _SEQUENCE
        else None
    ), end


def _read_ssh_string(data: bytes, at: int) -> tuple[bytes, int]:
    end = at + 4 + int.from_bytes(data[at : at + 4], "big")
    if end > len(data):
        raise ValueError("longer than what holds it")
    return data[at + 4 : end], end


def _parse_openssh_key(data: bytes, at: int) -> tuple[str | None, int]:
    cipher, at = _read_ssh_string(data, at + len(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, at = _read_ssh_string(data, at)
    num_keys = int.from_bytes(data[at : at + 4], "big")
    public, at = _read_ssh_string(data, at + 4)
    private, at = _read_ssh_string(data, at)
    is_valid = (
        num_keys == 1
        and _read_ssh_string(public, 0)[0].startswith(_SSH_KEY_TYPES)
        and len(private) > 8
    )
    # An unencrypted private section starts with two identical checkint values.
    return (
        "openssh"
        if is_valid and (cipher != b"none" or private[:4] == private[4:8])
        else None
    ), at


def _read_pgp_packet(data: bytes, at: int) -> tuple[int, int, int]:
    header = data[at : at + 6].ljust(6, b"\0")
    if header[0] >> 6 == 2 and header[0] & 3 < 3:
        tag = header[0] >> 2 & 15
        size = 1 << (header[0] & 3)
        length = int.from_bytes(header[1 : 1 + size], "big")
    elif header[0] >> 6 == 3 and header[1] < 192:
        tag, size, length = header[0] & 63, 1, header[1]
    elif header[0] >> 6 == 3 and header[1] < 224:
        tag = header[0] & 63
        size = 2
        length = (header[1] - 192 << 8) + header[2] + 192
    elif header[0] >> 6 == 3 and header[1] == 255:
        tag = header[0] & 63
        size = 5
        length = int.from_bytes(header[2:], "big")
    else:
        raise ValueError("no packet")
    if at + 1 + size + length > len(data):
        raise ValueError("longer than what holds it")
    return tag, at + 1 + size, at + 1 + size + length


def _parse_pgp_key(data: bytes, at: int) -> tuple[str | None, int]:
    tag, start, end = _read_pgp_packet(data, at)
    if tag not in _PGP_SECRET_TAGS or end - start < 40:
        return None, 0
    is_valid = data[start] in (4, 5, 6) and data[start + 5] in _PGP_ALGORITHMS
    while is_valid and end < len(data):
        _, _, end = _read_pgp_packet(data, end)
    return ("openpgp" if is_valid else None), end


def detect_private_key(data: bytes, at: int = 0) -> tuple[str, int] | None:
    """Return the format and end offset of the private key starting at ``at``, or None.

    Every nested length must fit within its container. Certificates and public keys are not
    secrets, so they are ignored.
    """
    for parse in (
        (_parse_openssh_key,)
        if data.startswith(_OPENSSH_MAGIC, at)
        else (_parse_der_key, _parse_pgp_key)
    ):
        try:
            key_format, end = parse(data, at)
        except ValueError:
            continue
        if key_format:
            return key_format, end
    return None


def detect_jws_algorithm(header: str, signature: str) -> str | None:
    """Return the JSON Web Signature algorithm if the signature length is valid for it."""
    try:
        fields = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return None
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    valid_sizes = (
        _SIGNATURE_BYTES.get(algorithm, ()) if isinstance(algorithm, str) else ()
    )
    return algorithm if len(from_base64(signature)) in valid_sizes else None
