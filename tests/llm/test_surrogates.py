"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import ipaddress
import re
from collections import Counter

import pytest

from forgelens.llm.entities import (
    full_name,
    iban_remainder,
    find_introduced_people,
    find_mentions,
)
from forgelens.llm.lookalikes import SurrogateGenerator, luhn_remainder
from forgelens.llm.names import KNOWN_NAMES, script_of
from forgelens.llm.surrogates import replace_personal_data, rewrite
from tests.llm.corpus import collect_by_id, documents, prose

KEY = b"made up"


def generate_surrogates(text: str, key: bytes = KEY) -> list[str]:
    rewritten = rewrite(text, SurrogateGenerator(key))
    return [rewritten["text"][start:end] for _, start, end in rewritten["spans"]]


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize(
    "kind,written",
    [
        ("email", "Jo.Doe42@mail7.example.com"),
        ("phone", "+1 (017) 555-0113"),
        ("phone", "202.555.0143"),
        ("phone", "+44 20 7946 0958"),
        ("card", "4111 1111 1111 1111"),
        ("card", "0759539412582376"),
        ("ssn", "078-05-1120"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ipv4", "192.0.2.17"),
    ],
)
def test_surrogate_preserves_entity_type_and_format_and_depends_on_key(kind, written):
    (surrogate,) = generate_surrogates(f"see 7 {written}, or {prose(0, 9)}")
    assert surrogate != written and shape(surrogate) == shape(written)
    assert [mention.kind for mention in find_mentions(surrogate)] == [kind]
    assert (
        [surrogate]
        == generate_surrogates(f"{written}.")
        != generate_surrogates(written, b"another")
    )


def test_surrogates_have_valid_checksums_and_ip_addresses():
    card, iban, address = generate_surrogates(
        "4111111111111111 DE89370400440532013000 2001:db8::8a2e:7334"
    )
    assert luhn_remainder(card) == 0 and iban_remainder(iban) == 1
    assert str(ipaddress.IPv6Address(address)) == address != "2001:db8::8a2e:7334"


def test_names_preserve_gender_script_and_coreference():
    given_name, surname, other_surname, repeated_surname = generate_surrogates(
        "Mary Quill met Dr. Okoro. QUILL's dog barked."
    )
    assert (
        KNOWN_NAMES[given_name.lower()] == ("LATIN", "female") and given_name != "Mary"
    )
    assert (
        repeated_surname == surname.upper()
        and len({surname, other_surname, "Quill", "Okoro"}) == 4
    )
    given_name, surname = generate_surrogates("Пришёл Иван Петров.")
    assert KNOWN_NAMES[given_name.lower()] == ("CYRILLIC", "male") and surname.endswith(
        "ов"
    )
    assert set(map(script_of, surname)) == {"CYRILLIC"} and surname != "Петров"
    assert generate_surrogates("Mrs. Zadie Quill")[0].endswith("lina")


def spans(text: str) -> list[tuple[str, str]]:
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Mrs. James left.", [("surname", "James")]),
        ("Dear Mr. Quill The parcel came. The end.", [("surname", "Quill")]),
        ("JOHN SMITH SAID SO", [("given_name", "JOHN"), ("surname", "SMITH")]),
        (
            "James Quill, Mrs. James",
            [("given_name", "James"), ("surname", "Quill"), ("surname", "James")],
        ),
        ("如有问题请发送邮件到jo@example.com谢谢.再见", [("email", "jo@example.com")]),
        (
            "到12345@example.com, 用户@例子.测试",
            [("email", "12345@example.com"), ("email", "用户@例子.测试")],
        ),
        (
            f"to...{'josé.' * 40}x@example.com",
            [("email", f"to...{'josé.' * 40}x@example.com")],
        ),
    ],
    ids=range(7),
)
def test_mention_spans_match_entity_boundaries(text, expected):
    assert spans(text) == expected


def test_person_gets_same_surrogate_regardless_of_title(any_spark):
    texts = [
        "Mrs. Zadie Quill",
        "Dr. Zadie Quill",
        "Ms. Zadie Okoro",
        "Mr. Zadie Quill",
        "Zadie Quill",
    ]
    texts += [
        "so ZADIE QUILL wrote, said Quill",
        "Quill Pens",
        "Mr. Kim Roe",
        "Mrs. Kim Roe",
        "Mary Roe",
    ]
    actual = collect_by_id(
        replace_personal_data(documents(any_spark, enumerate(texts)), KEY), "text"
    )
    assert (
        len({actual[n].split(". ")[-1] for n in (0, 1, 3, 4)}) == 1
        and "lina " in actual[4]
    )
    assert (
        actual[4].upper() in actual[5]
        and "Quill" not in actual[5]
        and actual[6] == texts[6]
    )

    # Single-process reference: count gender votes per name and pass all people to each rewrite.
    votes = Counter(
        m.value for text in texts for m in find_mentions(text) if m.kind == "given_name"
    )
    overrides = [
        ("person", full_name(person))
        for text in texts
        for person in find_introduced_people(text)
    ]
    for name in ("zadie", "kim"):
        vote_margin = votes[f"female:{name}"] - votes[f"male:{name}"]
        overrides.append(
            ("given_name", f"{'female' if vote_margin > 0 else 'unknown'}:{name}")
        )
    overrides = [{"kind": kind, "value": value} for kind, value in overrides]
    expected = [
        rewrite(text, SurrogateGenerator(KEY), overrides) or {"text": text}
        for text in texts
    ]
    assert actual == {n: record["text"] for n, record in enumerate(expected)}


def test_format_variants_of_same_entity_share_surrogate():
    a, b, c, d = generate_surrogates(
        "+1 (202) 555-0143, 202-555-0143, jo@example.com, JO@EXAMPLE.COM"
    )
    assert re.sub(r"\D", "", a) == "1" + re.sub(r"\D", "", b) and c.upper() == d


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0, or 1.2.3.4.5",
        "On 2024-03-01 at 12:30:45",
        "The Public License",
        "Mary said",
    ]
    + [
        "ab1234567890123456cd",
        "3.14159265358979323",
        "999.1.1.1",
        "@home",
        "Dr. and Mr.",
    ],
)
def test_text_without_pii_has_no_mentions(text):
    assert not find_mentions(text)


def test_resolves_collisions_across_documents(any_spark):
    # Use enough values in a small format space to force collisions on the first attempt.
    originals = [f"{a}@{b}.org" for a in "aeiou" for b in "aeio"] + [
        f"1.1.{n % 9}.{n // 9}" for n in range(80)
    ]
    rows = [
        (n, f"{value} and {originals[0]}")
        for n, value in enumerate(originals + originals)
    ]
    texts = collect_by_id(
        replace_personal_data(documents(any_spark, rows), KEY), "text"
    )
    surrogates = [texts[n].split(" and ")[0] for n in range(len(originals))]
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert texts == {
        n: f"{value} and {surrogates[0]}"
        for n, value in enumerate(surrogates + surrogates)
    }


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 100000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, f"{long_text} Mr. Quill"),
        *[(4, "jo@example.com")] * 2,
    ]
    docs_df = documents(spark, rows)
    result_df = replace_personal_data(docs_df, KEY)
    assert result_df.columns == docs_df.columns and result_df.count() == 6
    (name,), (address,) = generate_surrogates("Mr. Quill"), generate_surrogates(
        "jo@example.com"
    )
    assert collect_by_id(result_df, "text") == dict(rows) | {
        None: f"{long_text} Mr. {name}",
        4: address,
    }
    assert not replace_personal_data(documents(spark, []), KEY).count()
