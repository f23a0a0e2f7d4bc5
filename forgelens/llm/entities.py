"""Detect PII in text and normalize mentions to canonical entity values."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

from forgelens.llm.names import COMMON_WORDS, GIVEN_NAMES, KNOWN_NAMES, TITLES, UNKNOWN


class Mention(NamedTuple):
    """A text span with its entity type and normalized value."""

    start: int
    end: int
    kind: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBER_END = r"(?!\w|[.-]\d)"
# Patterns are tried in this order at each candidate position.
_NUMBER_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "ipv6": r"(?:[0-9A-Fa-f]{1,4}:){1,7}(?::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:])",
    "card": rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "phone": (
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        rf"|\+\d(?:[ .-]?\(\d{{1,4}}\)|[ .-]?\d){{7,14}}){_NUMBER_END}"
    ),
}
_NUMBER = re.compile(
    r"(?<![\w+])(?<!\d[.-])(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_PATTERNS.items())
    + ")",
    re.ASCII,
)
# Search for numbers only near digits, which is much faster than trying every position.
_DIGITS = re.compile(r"[0-9](?:[^0-9]{0,40}[0-9])*")
_NUMBER_MARGIN = 40

_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_LOCAL_PART_SYMBOLS = ".%+'-"

_WORD = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
_GIVEN = "|".join(
    f"{name}|{name.upper()}" for names in GIVEN_NAMES.values() for name in names
)
_NAME_START = rf"(?:{'|'.join(TITLES)})\.?|{_GIVEN}"
_INITIAL = r"(?:[^\W\d_]\. )?"
_NAME = re.compile(
    rf"\b(?=({_NAME_START}) {_INITIAL}({_WORD})(?: {_INITIAL}({_WORD}))?)"
)
_TWO_WORDS = re.compile(rf"(?<![\w'’-])(?![a-z])(?=({_WORD}) {_INITIAL}({_WORD}))")
_ANY_WORD = re.compile(r"[^\W\d_]+")

# RE2 prefilters: the first matches any text with a mention, the second any text with a full name.
ENTITY_PREFILTER_PATTERN = rf"[0-9@]|(?:{_NAME_START}) \p{{Lu}}"
FULL_NAME_PREFILTER_PATTERN = r"\p{Lu}[\p{L}'’-]+ \p{Lu}"


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
        % 97
    )


def _normalize_number(kind: str, raw_value: str) -> str | None:
    if kind == "ipv4":
        return raw_value
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    value = "".join(filter(str.isalnum, raw_value))
    if kind == "phone" and len(value) == 10 and not raw_value.startswith("+"):
        return "1" + value
    return value if kind != "iban" or iban_remainder(value) == 1 else None


def _find_numbers(text: str) -> Iterator[Mention]:
    for digits in _DIGITS.finditer(text):
        start = max(digits.start() - _NUMBER_MARGIN, 0)
        end = digits.end() + _NUMBER_MARGIN
        for match in _NUMBER.finditer(text, start, end):
            if value := _normalize_number(match.lastgroup, match[0]):
                yield Mention(*match.span(), match.lastgroup, value)


def _is_caseless(character: str) -> bool:
    """Check for a letter in a caseless script (e.g. Chinese, Thai), where words may adjoin an email."""
    return character.isalpha() and character.upper() == character.lower()


def _find_emails(text: str) -> Iterator[Mention]:
    for domain in _DOMAIN.finditer(text):
        at_pos = start = domain.start()
        local_is_caseless = _is_caseless(text[at_pos - 1 : at_pos])
        while start and (
            text[start - 1].isalnum() or text[start - 1] in _LOCAL_PART_SYMBOLS + "_"
        ):
            if (
                text[start - 1].isalpha()
                and _is_caseless(text[start - 1]) != local_is_caseless
            ):
                break
            start -= 1
        start = at_pos - len(text[start:at_pos].lstrip(_LOCAL_PART_SYMBOLS))
        caseless_pos = next(
            (i for i in range(*domain.span()) if _is_caseless(text[i])), domain.end()
        )
        end = (_DOMAIN.match(text, at_pos, caseless_pos) or domain).end()
        if start < at_pos:
            yield Mention(start, end, "email", text[start:end].lower())


def _is_name(word: str | None, all_caps: bool = False) -> bool:
    if not word or word in TITLES or word.lower() in COMMON_WORDS:
        return False
    return len(word) > 1 and word[0].isupper() and word.isupper() == all_caps


def _name_parts(match: re.Match, group: int) -> list[re.Match]:
    """Return the capitalised parts of a word such as ``Marie-Claire`` or ``Quill's``."""
    parts = _ANY_WORD.finditer(match.string, *match.span(group))
    return [part for part in parts if len(part[0]) > 1 and part[0][0].isupper()]


def _person_mentions(
    match: re.Match, groups: list[int], default_gender: str = UNKNOWN
) -> list[Mention]:
    """Build name mentions from the given match groups, treating the last as the surname."""
    mentions = []
    for group in groups:
        for part in _name_parts(match, group):
            name = part[0].lower()
            if group == groups[-1]:
                mentions.append(Mention(*part.span(), "surname", name))
            else:
                _, gender = KNOWN_NAMES.get(name, (None, default_gender))
                mentions.append(Mention(*part.span(), "given_name", f"{gender}:{name}"))
    return mentions


def strip_gender(kind: str, value: str) -> str:
    """Remove the gender prefix from a given name, leaving other entity values unchanged."""
    return value.partition(":")[2] if kind == "given_name" else value


def full_name(person: list[Mention]) -> str:
    """Return the normalized full name used to match a person across documents."""
    return " ".join(strip_gender(part.kind, part.value) for part in person)


def find_introduced_people(text: str) -> Iterator[list[Mention]]:
    """Yield names that follow a title or start with a known given name. A single word is a surname."""
    prev_end = 0
    for match in _NAME.finditer(text):
        prefix, first_word, second_word = match.groups()
        gender = TITLES.get(prefix.rstrip("."))
        all_caps = prefix.isupper()
        if match.start() < prev_end or not _is_name(first_word, all_caps):
            continue
        groups = [2] if gender else [1, 2]
        if _is_name(second_word, all_caps) and (
            gender or first_word.lower() in KNOWN_NAMES
        ):
            groups.append(3)
        prev_end = match.end(groups[-1])
        yield _person_mentions(match, groups, gender or UNKNOWN)


def find_candidate_people(text: str) -> Iterator[list[Mention]]:
    """Yield pairs of adjacent capitalised words as candidate names.

    A candidate counts as a name only if ``find_introduced_people`` finds it in some document.
    """
    for match in _TWO_WORDS.finditer(text):
        if all(_is_name(word, match[1].isupper()) for word in match.groups()):
            yield _person_mentions(match, [1, 2])


def _find_people(text: str, full_names: Collection[str]) -> Iterator[Mention]:
    """Yield every mention of any part of a name introduced in the text or matched in ``full_names``."""
    people = list(find_introduced_people(text))
    people += (
        [p for p in find_candidate_people(text) if full_name(p) in full_names]
        if full_names
        else []
    )
    parts = [part for person in people for part in person]
    # A standalone word takes the kind it was first detected as; a known gender applies throughout.
    kinds_by_start = {part.start: part.kind for part in reversed(parts)}
    kinds_by_name = {
        strip_gender(part.kind, part.value): part.kind for part in reversed(parts)
    }
    sorted_parts = sorted(
        reversed(parts), key=lambda part: not part.value.startswith(f"{UNKNOWN}:")
    )
    values = {
        (part.kind, strip_gender(part.kind, part.value)): part.value
        for part in sorted_parts
    }
    for word in _ANY_WORD.finditer(text) if parts else ():
        if word[0][0].isupper() and (name := word[0].lower()) in kinds_by_name:
            kind = kinds_by_start.get(word.start(), kinds_by_name[name])
            yield Mention(*word.span(), kind, values[kind, name])


def find_mentions(text: str, full_names: Collection[str] = ()) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions: list[Mention] = []
    candidates = [
        *_find_emails(text),
        *_find_numbers(text),
        *_find_people(text, full_names),
    ]
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
