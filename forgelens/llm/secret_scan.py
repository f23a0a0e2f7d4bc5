"""Secret detection using regex matching and structural validation of decoded candidates."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, coalesce, concat_ws, transform

from forgelens.llm.key_formats import (
    KEY_START,
    from_base64,
    detect_private_key,
    detect_jws_algorithm,
)
from forgelens.llm.tasks import make_text_udf

# Detected by regex only: credential assignments, access key IDs and long hex strings.
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token")
SECRETS_SCHEMA = "array<struct<kind string, start long, end long, format string>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_LINE_BREAK = r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*)"
_BASE64 = r"[A-Za-z0-9+/_-]"
_BASE64_BLOCK = re.compile(
    rf"(?<!{_BASE64}){_BASE64}{{40,}}(?:{_LINE_BREAK}(?!-----){_BASE64}+)*={{0,2}}"
)
_HEX_BLOCK = re.compile(
    rf"[0-9A-Fa-f]{{2}}(?:(?:[: ]|:?{_LINE_BREAK})?[0-9A-Fa-f]){{62,}}"
)
_BASE64_DIGITS = re.compile(rf"\\[rn]|({_BASE64}+)")
_HEX_DIGITS = re.compile(r"([0-9A-Fa-f]+)")
_TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]{10,})\.[\w-]*\.([\w-]{40,})", re.ASCII)

# Matches every text that contains a secret, so a fast RE2 pass can skip the rest.
_SECRET_PREFILTER_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{40}"
    r"|(?:[0-9A-Fa-f]{2}[: ]?){8}"
)

Secret = tuple[str, int, int, str | None]


def _find_pattern_secrets(text: str, whole_assignments: bool) -> Iterator[Secret]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if whole_assignments else 2), None
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, *match.span(), None


class _EncodedCandidate:
    """A candidate's base64 or hex digits, stripped of separators and mapped to text offsets."""

    def __init__(self, block: re.Match, digit_pattern: re.Pattern) -> None:
        chunks = [
            chunk
            for chunk in digit_pattern.finditer(block.string, *block.span())
            if chunk[1]
        ]
        self.digits = "".join(chunk[1] for chunk in chunks)
        self._starts = [chunk.start() for chunk in chunks]
        self._before = [0, *accumulate(len(chunk[1]) for chunk in chunks)]

    def place(self, digit_index: int) -> int:
        chunk_index = bisect_right(self._before, digit_index) - 1
        return self._starts[chunk_index] + digit_index - self._before[chunk_index]

    def keys(
        self, decode: Callable[[str], bytes], digits: int, size: int
    ) -> Iterator[Secret]:
        """Yield private keys at any offset, where ``digits`` characters encode ``size`` bytes.

        A preceding word or line can be matched as part of the candidate, so every alignment is tried.
        """
        for shift in range(digits):
            data, end = decode(self.digits[shift:]), 0
            for offset in map(re.Match.start, KEY_START.finditer(data)):
                if (
                    offset >= end
                    and offset % size == 0
                    and (key := detect_private_key(data, offset))
                ):
                    key_format, end = key
                    first = shift + offset * digits // size
                    last = shift + ceil(end * digits / size) - 1
                    yield "private_key", self.place(first), self.place(
                        last
                    ) + 1, key_format


def _decode_base64(digits: str) -> bytes:
    return from_base64(digits[:-1] if len(digits) % 4 == 1 else digits)


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _detect_nested_key(digits: str) -> str | None:
    """Return the format of a key inside a base64-encoded file, as found in config stores."""
    payloads = (_decode_base64(digits[shift:]) for shift in range(4))
    texts = (data.decode("latin-1") for data in payloads if b"PRIVATE KEY" in data)
    return next(
        (
            key_format
            for text in texts
            for *_, key_format in _find_private_keys(text, nested=True)
        ),
        None,
    )


def _find_private_keys(text: str, nested: bool = False) -> Iterator[Secret]:
    for block in _BASE64_BLOCK.finditer(text):
        candidate = _EncodedCandidate(block, _BASE64_DIGITS)
        key_format = None
        for kind, start, end, key_format in candidate.keys(_decode_base64, 4, 3):
            yield kind, start, (
                block.end() if text.startswith("=", end) else end
            ), key_format
        if not (key_format or nested) and (
            key_format := _detect_nested_key(candidate.digits)
        ):
            yield "private_key", *block.span(), key_format
    for block in _HEX_BLOCK.finditer(text):
        yield from _EncodedCandidate(block, _HEX_DIGITS).keys(_decode_hex, 2, 1)


def _find_signed_tokens(text: str) -> Iterator[Secret]:
    for match in _TOKEN.finditer(text):
        if algorithm := detect_jws_algorithm(match[1], match[2]):
            yield "signed_token", *match.span(), algorithm


def secrets_in(text: str, whole_assignments: bool = False) -> list[Secret]:
    """Return all secrets in ``text`` sorted by start offset, with ties in declared kind order."""
    secrets = [
        *_find_pattern_secrets(text, whole_assignments),
        *_find_private_keys(text),
        *_find_signed_tokens(text),
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def scan_secrets(docs: DataFrame, whole_assignments: bool = False) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start``, ``end`` and ``format``.

    Offsets are in code points with exclusive ends, and secret values are not copied. The
    ``PATTERN_KINDS`` are leftmost matches that do not overlap within a kind. An ``assign`` span
    covers the assigned value, or the keyword through the value if ``whole_assignments`` is set.
    The ``CONFIRMED_KINDS`` are base64 or hex sequences that decode to a PKCS #1, PKCS #8, SEC 1,
    DSA, OpenSSH or OpenPGP private key, even if line-wrapped or preceded by other text, and JSON Web
    Signatures whose header and signature are consistent. Spans of different kinds may overlap.

    Requires no shuffle and never truncates text. Null or empty text yields an empty array.
    Duplicate rows are preserved, an existing ``secrets`` column is overwritten, and empty input
    returns an empty DataFrame.
    """
    scan = partial(secrets_in, whole_assignments=whole_assignments)
    secrets = make_text_udf(scan, SECRETS_SCHEMA, only_if=_SECRET_PREFILTER_PATTERN)(
        "text"
    )
    return docs.withColumn("secrets", coalesce(secrets, array().cast(SECRETS_SCHEMA)))


def span_list(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
