"""Dense document-level toxicity features. Each distinct token is processed once per shard."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelens.llm.tasks import iter_utf8_values

# Common abusive English words. The lexicon learned from labels covers other words and languages.
INSULTS = """
    braindead clown coward creep cretin degenerate dimwit disgusting dumb dumbass filth filthy fool
    freak garbage halfwit idiot idiotic ignorant imbecile jackass jerk liar loser lowlife lunatic
    moron moronic nitwit parasite pathetic pig psycho repulsive scum scumbag stupid trash ugly
    useless vermin vile worthless
"""
PROFANITY = """
    arse arsehole ass asshole bastard bitch bollocks bullshit crap damn dick dickhead douche fuck
    fucked fucker fucking goddamn piss prick shit shitty stfu twat wanker
"""
THREATS = "beat burn choke destroy die hang hate hurt kill kys murder punch shoot stab strangle"
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your youre yours yourself yourselves u ur du dich dir dein deine euch
    tu toi vous votre tú usted ustedes vosotros
"""

# The learned lexicon matches whole words and prefixes of these lengths.
STEM_LENGTHS = range(3, 9)
WORD_END = " "

FEATURES = (
    "offence_density",
    "offence_peak",
    "insult_density",
    "profanity_density",
    "threat_density",
    "learned_density",
    "learned_weight_density",
    "learned_top_weight",
    "offence_variety",
    "second_person_density",
    "second_person_proximity",
    "addressed_density",
    "capital_share",
    "shouted_density",
    "punctuation_share",
    "exclamation_density",
    "obfuscation_density",
    "obfuscated_offence_density",
    "log_words",
)

# Minimum learned weight for a word to count as offensive, and the sliding window size in words.
_OFFENSIVE_WEIGHT = 2.5
_PASSAGE = 50

_INSULT, _PROFANE, _THREAT, _PRONOUN = range(1, 5)
_WORD_LISTS = {
    _INSULT: INSULTS,
    _PROFANE: PROFANITY,
    _THREAT: THREATS,
    _PRONOUN: SECOND_PERSON,
}
_WORD_CATEGORIES = {
    word: category for category, words in _WORD_LISTS.items() for word in words.split()
}
_WORD_CATEGORIES |= {
    word + ("es" if word.endswith(("s", "ch", "sh")) else "s"): category
    for word, category in _WORD_CATEGORIES.items()
    if category in (_INSULT, _PROFANE)
}
_SEPARATORS = b',;:()[]{}<>"/|='
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_STRIP_CHARS = string.punctuation.replace("$", "").replace("@", "") + "«»„“”‘’…¡¿"
# Map leetspeak characters to letters and remove separators inserted to obfuscate a word.
_DEOBFUSCATION_TABLE = str.maketrans(
    "013457@$!", "oieastasi", ".*_-'’\xad\u200b\u200c\u200d"
)
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d_][\d@$!*._\xad\u200b-\u200d]+[^\W\d_]|^[\d$][^\W\d_]{2}"
)
_ELONGATION_PATTERN = re.compile(r"([^\W\d_])\1\1+")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")
# Map Cyrillic and Greek homoglyphs to Latin, map l to i (1 can mean either), and strip accents.
_HOMOGLYPHS = str.maketrans("аеікорсухѕαεικνορτυl", "aeikopcyxsaeikvoptui")
_HOMOGLYPHS |= dict.fromkeys(range(0x300, 0x370))
# Doubled and non-ASCII letters are common, so on their own they only count as obfuscation in words
# of at least these lengths.
_HIDDEN_BY_DOUBLING, _HIDDEN_BY_SCRIPT = 6, 4


def _skeleton(word: str) -> str:
    """Return the word with homoglyphs normalized and repeated characters collapsed."""
    return _REPEATED_CHAR_PATTERN.sub(
        "", unicodedata.normalize("NFKD", word).lower().translate(_HOMOGLYPHS)
    )


_ABUSIVE_WORDS = [
    word for word, category in _WORD_CATEGORIES.items() if category != _PRONOUN
]
_WORDS_BY_SKELETON = {_skeleton(word): word for word in reversed(_ABUSIVE_WORDS)}
_SPELLED_OUT_PATTERN = r"(?i)\b(?:{})\b".format(
    "|".join(map(" ".join, sorted(_ABUSIVE_WORDS, reverse=True)))
)


def _unmask_word(word: str) -> str | None:
    """Return the abusive word matching a masked one like ``f*ck``, preferring profanity as likeliest."""
    matches = [
        candidate
        for candidate in _ABUSIVE_WORDS
        if len(candidate) == len(word)
        and all(a in ("*", b) for a, b in zip(word, candidate))
    ]
    return min(
        matches,
        key=lambda candidate: _WORD_CATEGORIES[candidate] != _PROFANE,
        default=None,
    )


def normalize_token(token: str) -> tuple[str, bool]:
    """Return the normalized word and whether the token was obfuscated, as in ``1d10t``."""
    word = token.strip(_STRIP_CHARS).lower()
    is_obfuscated = False
    if word in _WORD_CATEGORIES or word.isdigit():
        return word, False
    if not word.isalpha():
        if "*" in word and (matched_word := _unmask_word(word)):
            return matched_word, True
        word, is_obfuscated = word.translate(_DEOBFUSCATION_TABLE), bool(
            _OBFUSCATION_PATTERN.search(word)
        )
    if word.isascii() and not is_obfuscated and not _REPEATED_CHAR_PATTERN.search(word):
        return word, False
    collapsed, num_elongations = _ELONGATION_PATTERN.subn(r"\1", word)
    is_obfuscated |= num_elongations > 0
    min_length = (
        1
        if is_obfuscated
        else _HIDDEN_BY_DOUBLING if word.isascii() else _HIDDEN_BY_SCRIPT
    )
    matched_word = _WORDS_BY_SKELETON.get(_skeleton(word), "")
    return (
        (matched_word, True)
        if min_length <= len(matched_word) <= len(word)
        else (collapsed, is_obfuscated)
    )


def _join_spelled_out(texts: pa.Array) -> pa.Array:
    """Rewrite abusive words like ``i d i o t`` as ``i.d.i.o.t``, a single obfuscated token."""
    has_match = pc.match_substring_regex(texts, _SPELLED_OUT_PATTERN)
    replacements = [
        re.sub(_SPELLED_OUT_PATTERN, lambda match: match[0].replace(" ", "."), text)
        for text in texts.filter(has_match).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, has_match, pa.array(replacements, texts.type))
        if replacements
        else texts
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: distinct ``spellings``, and each token's spelling and text index."""

    texts: list[bytes]
    spellings: list[str]
    spelling: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, text_array: pa.Array) -> Tokens:
        texts = list(iter_utf8_values(text_array))
        cleaned_texts = [
            text.translate(_SEPARATORS_TO_SPACES).decode(errors="replace")
            for text in texts
        ]
        token_lists = pc.utf8_split_whitespace(
            _join_spelled_out(pa.array(cleaned_texts, pa.large_string()))
        )
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        return cls(
            texts, encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), text_ids
        )


def _token_features(
    token: str, lexicon: Mapping[str, float], stem_prefixes: set[str]
) -> tuple:
    word, is_obfuscated = normalize_token(token)
    weight = 0.0
    if (word + WORD_END)[: STEM_LENGTHS[0]] in stem_prefixes:
        stems = [
            word + WORD_END,
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        ]
        weight = max([lexicon.get(stem, 0.0) for stem in stems])
    uppercase_count = 0 if token.islower() else sum(map(str.isupper, token))
    return (
        _WORD_CATEGORIES.get(word, 0),
        weight,
        is_obfuscated,
        uppercase_count,
        len(token),
    )


def _inverse_distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target in the same text, or 0 if none."""
    proximity = np.zeros(len(positions))
    for offset in (-1, 0) if len(targets) else ():
        neighbors = targets[
            np.clip(np.searchsorted(targets, positions) + offset, 0, len(targets) - 1)
        ]
        same_text = text_ids[neighbors] == text_ids[positions]
        proximity = np.maximum(
            proximity, same_text / np.maximum(np.abs(neighbors - positions), 1)
        )
    return proximity


def toxicity_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null and empty texts get all zeros."""
    tokens = Tokens.of(texts)
    stem_prefixes = {stem[: STEM_LENGTHS[0]] for stem in lexicon}
    vocab_features = [
        _token_features(token, lexicon, stem_prefixes) for token in tokens.spellings
    ]
    feature_lookup = np.array(vocab_features, np.float32).reshape(-1, 5).T
    category, weight, is_obfuscated, uppercase_count, token_length = feature_lookup[
        :, tokens.spelling
    ]

    def sum_by_text(
        values: np.ndarray | None, text_ids: np.ndarray = tokens.text
    ) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts))

    def max_by_text(values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_ids, values)
        return maxima

    offence_positions = np.flatnonzero(
        np.isin(category, (_INSULT, _PROFANE)) | (weight >= _OFFENSIVE_WEIGHT)
    )
    offence_text_ids = tokens.text[offence_positions]
    # Pad between texts by one window length so that no window spans two texts.
    padded_positions = offence_positions + offence_text_ids * _PASSAGE
    window_counts = np.searchsorted(
        padded_positions, padded_positions + _PASSAGE
    ) - np.arange(len(padded_positions))
    distinct_offence_text_ids = np.unique(
        np.column_stack([offence_text_ids, tokens.spelling[offence_positions]]), axis=0
    )[:, 0]
    pronoun_proximity = _inverse_distance_to_nearest(
        offence_positions, np.flatnonzero(category == _PRONOUN), tokens.text
    )
    punctuation = string.punctuation.encode()
    byte_counts = [
        (len(t), len(t.translate(None, punctuation)), t.count(b"!"))
        for t in tokens.texts
    ]
    total_bytes, non_punctuation_bytes, exclamation_count = np.reshape(
        byte_counts, (-1, 3)
    ).T
    word_count = np.maximum(sum_by_text(None), 1)
    features = {
        "offence_density": sum_by_text(None, offence_text_ids) / word_count,
        "offence_peak": max_by_text(window_counts, offence_text_ids),
        "insult_density": sum_by_text(category == _INSULT) / word_count,
        "profanity_density": sum_by_text(category == _PROFANE) / word_count,
        "threat_density": sum_by_text(category == _THREAT) / word_count,
        "learned_density": sum_by_text(weight > 0) / word_count,
        "learned_weight_density": sum_by_text(weight) / word_count,
        "learned_top_weight": max_by_text(weight[weight > 0], tokens.text[weight > 0]),
        "offence_variety": sum_by_text(None, distinct_offence_text_ids)
        / np.sqrt(word_count),
        "second_person_density": sum_by_text(category == _PRONOUN) / word_count,
        "second_person_proximity": max_by_text(pronoun_proximity, offence_text_ids),
        "addressed_density": sum_by_text(pronoun_proximity, offence_text_ids)
        / word_count,
        "capital_share": sum_by_text(uppercase_count)
        / np.maximum(sum_by_text(token_length), 1),
        "shouted_density": sum_by_text(uppercase_count > 2) / word_count,
        "punctuation_share": (total_bytes - non_punctuation_bytes)
        / np.maximum(total_bytes, 1),
        "exclamation_density": exclamation_count / word_count,
        "obfuscation_density": sum_by_text(is_obfuscated) / word_count,
        "obfuscated_offence_density": sum_by_text(
            is_obfuscated[offence_positions], offence_text_ids
        )
        / word_count,
        "log_words": np.log(word_count),
    }
    return np.column_stack([features[name] for name in FEATURES])
