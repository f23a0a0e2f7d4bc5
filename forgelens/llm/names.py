"""Reference data for personal names: common given names, titles, and phonemes for surrogates."""

from __future__ import annotations

import unicodedata

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names by script and gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima "
        "Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucy Margaret Maria "
        "Marie Mary Monika Nathalie Olivia Patricia Priya Sarah Sophie Susan Ursula"
    ).split(),
    ("LATIN", MALE): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David François George Giovanni Henry Jacques "
        "James Javier John Joseph Juan Kevin Klaus Luis Marco Matthew Michael Miguel Mohammed "
        "Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr господин κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), UNKNOWN),
}

# English, German, French and Spanish stop words that often start a sentence right after a name,
# or follow a name in all-caps text.
COMMON_WORDS = frozenset("""
    about after all also and are as at before best but by dear did for from had has have he hello
    her here his how however if in is it its my no not now of on or our please regards said says
    she so thank thanks that the their then there these they this to was we were what when where
    which who why with yes you your
    aber auf bitte das dem den der die ein eine er es für hat ich ihr im ist mit nicht sie und wir
    avec ce dans elle est et il je la le les mais merci nous pour un une vous
    con el ella en las los para pero por que una
    """.split())

# Consonants and vowels by script. Generated names alternate between the two.
PHONEMES = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτ", "αειο"),
}

# Suffixes for generated given names.
GIVEN_ENDINGS = {
    "LATIN": {FEMALE: "lina", MALE: "nald", UNKNOWN: "n"},
    "CYRILLIC": {FEMALE: "лина", MALE: "слав", UNKNOWN: "н"},
    "GREEK": {FEMALE: "νθη", MALE: "νος", UNKNOWN: "ν"},
}

# Gendered surname suffixes as (female, male) pairs. Surrogates preserve the original suffix.
SURNAME_ENDINGS = (
    ("ова", "ов"),
    ("ева", "ев"),
    ("ина", "ин"),
    ("ская", "ский"),
    ("οπούλου", "όπουλος"),
    ("άκη", "άκης"),
    ("ová", "ov"),
    ("ska", "ski"),
)

KNOWN_NAMES = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}


def script_of(letter: str) -> str:
    """Return a letter's script (e.g. LATIN), taken from the first word of its Unicode name."""
    return unicodedata.name(letter, "LATIN").split()[0]
