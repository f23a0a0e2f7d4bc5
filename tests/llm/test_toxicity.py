"""All abusive language in these tests is synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from forgelens.llm.boosting import IsotonicCalibrator, fit_forest
from forgelens.llm.queries import read, toxicity_scores
from forgelens.llm.toxicity import fit_toxicity, score_toxicity
from forgelens.llm.toxicity_features import FEATURES, normalize_token, toxicity_features
from tests.llm.corpus import collect_by_id, write_data_folder, documents, prose
from tests.support import collect_multiset, frame

# A synthetic stem that can only be learned from the labels, and obfuscated known insults.
TOXIC_TERMS = (
    ["grobka", "grobulo", "grobmi", "grobren"],
    ["you 1d10t!", "STUUUPID", "l.o.s.e.r"],
)


def text(seed: int) -> str:
    """Generate a text, inserting toxic terms when the seed is a multiple of four."""
    rng = random.Random(seed)
    words = prose(seed, rng.randint(30, 90)).split()
    for word in rng.choices(TOXIC_TERMS[seed % 8 // 4], k=3) if seed % 4 == 0 else ():
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def labels(spark, rows):
    return frame(spark, "doc_id long, toxic int", rows)


def features(*texts, lexicon=None):
    rows = toxicity_features(pa.array(texts, pa.string()), lexicon or {})
    return [dict(zip(FEATURES, row)) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [(n, text(n)) for n in range(600)])
    labels_df = labels(
        spark,
        [(n, int(n % 4 == 0)) for n in range(900)] + [(None, 1), (1, 7), (2, None)],
    )
    return fit_toxicity(docs_df, labels_df, max_examples=400)


@pytest.mark.parametrize("token", ["1d10t", "I.D.I.O.T.", "idiooot!", "id\u200biot"])
def test_normalizes_obfuscated_tokens(token):
    assert normalize_token(token) == ("idiot", True)


@pytest.mark.parametrize(
    ("word", "tokens"),
    {
        "idiot": ["idiоt", "ｉｄｉｏｔ", "ÍDÍÓT", "id**t", "𝐈𝐃𝐈𝐎𝐓"],
        "asshole": ["asssshole", "a$$h0le", "a**hole"],
        "fool": ["foooool", "f00l"],
        "worthless": ["w0rth1ess", "worthlesss"],
        "stupid": ["stuupid"],
        "shit": ["s**t", "sh*t"],
    }.items(),
)
def test_normalizes_masked_characters_homoglyphs_and_repeated_letters(word, tokens):
    assert [normalize_token(token) for token in tokens] == [(word, True)] * len(tokens)


def test_plain_words_and_numbers_are_not_flagged_as_obfuscated():
    assert not any(
        normalize_token(token)[1]
        for token in ("Idiot!", "1000", "you're", "well-known")
    )
    for token in (
        "as",
        "às",
        "assess",
        "looser",
        "hatte",
        "shot",
        "pis",
        "café",
        "россия",
        "kill",
    ):
        assert normalize_token(token) == (token, False)


def test_space_separated_insult_counts_as_one_obfuscated_word():
    spaced, benign, dotted = features(
        "you are a L O S E R !", "a b c d e", "you are a L.O.S.E.R !"
    )
    assert (
        spaced["obfuscated_offence_density"]
        == dotted["obfuscated_offence_density"]
        == 1 / 5
    )
    assert not benign["obfuscation_density"] and benign["log_words"] == pytest.approx(
        np.log(5)
    )


def test_features_match_hand_computed_values_and_do_not_leak_across_texts():
    first, second, *empty_rows = features(
        "YOU are an 1diot!! grobka",
        "you, kill scum",
        "",
        None,
        lexicon={"grob": 3.0, "are ": 2.0},
    )
    assert list(first.values()) == pytest.approx(
        [
            2 / 5,
            2,
            1 / 5,
            0,
            0,
            2 / 5,
            1,
            3,
            2 / 5**0.5,
            1 / 5,
            1 / 3,
            (1 / 3 + 1 / 4) / 5,
        ]
        + [3 / 21, 1 / 5, 2 / 25, 2 / 5, 1 / 5, 1 / 5, np.log(5)]
    )
    assert second == features("you, kill scum")[0] and second["threat_density"] == 1 / 3
    assert not any(value for row in empty_rows for value in row.values())


def test_boosting_learns_feature_interactions():
    rows = np.random.default_rng(0).random((3000, 4))
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)
    forest = fit_forest(rows[:2000], targets[:2000].astype(int))
    assert np.mean((forest.margins(rows[2000:]) > 0) == targets[2000:]) > 0.97


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(0)
    margins = rng.integers(0, 12, 200)
    targets = rng.random(200) < margins / 12

    def positive_rate(low, high):
        return targets[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(positive_rate(low, high) for high in range(margin, 12))
            for low in range(margin + 1)
        )
        for margin in range(12)
    ]
    assert IsotonicCalibrator.fit(margins, targets)(np.arange(12)) == pytest.approx(
        expected
    )


def test_classifies_unseen_texts_using_known_and_learned_terms(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(n, text(n)) for n in range(1000, 1400)]), model
    )
    is_correct = [
        (score >= 0.5) == (n % 4 == 0)
        for n, score in collect_by_id(scored_df, "score").items()
    ]
    assert np.mean(is_correct) > 0.98 and "grob" in model.lexicon


def test_benign_words_sharing_prefix_with_insult_are_not_flagged(spark, model):
    benign_text = (
        f"{prose(1, 50)} the student lost an idiom while studying the group of losses"
    )
    assert (
        collect_by_id(
            score_toxicity(documents(spark, [(1, benign_text)]), model), "score"
        )[1]
        < 0.5
    )
    assert not {"gro", "idi", "los", "stu"} & model.lexicon.keys()


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = prose(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " you idiot" * 4000),
        *[(None, text(0))] * 2,
    ]
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(docs_df, model)
    scores = collect_by_id(scored_df, "score")
    assert (
        scored_df.columns == docs_df.columns
        and collect_multiset(scored_df, "doc_id", "score")[None, scores[None]] == 2
    )
    assert scores[1] == scores[2] < 0.5 and scores[3] < 0.5 <= min(
        scores[4], scores[None]
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("given", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, given, score):
    docs_df = documents(spark, [(1, "idiot"), (2, None)])
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, given)))
    assert collect_by_id(scored_df, "score") == {1: score, 2: score}


def test_held_out_labels_and_duplicates_do_not_affect_scores(spark, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(300)}
    rows = [(n, text(n if n < 200 else 8)) for n in range(300)]
    assert not held_out[8]
    true_labels = [(n, 1, int(n % 4 == 0)) for n in range(200)]
    modified_labels = [(n, 1, toxic ^ held_out[n]) for n, _, toxic in true_labels]
    modified_labels += [(n, 1, 1) for n in range(200, 300)]
    baseline_df, modified_df = (
        toxicity_scores(
            spark, write_data_folder(tmp_path / name, documents=rows, labels=label_rows)
        )
        for name, label_rows in (("true", true_labels), ("changed", modified_labels))
    )
    assert (
        collect_multiset(baseline_df) == collect_multiset(modified_df)
        and collect_by_id(baseline_df, "held_out") == held_out
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in baseline_df.collect()
    )


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    scored_df = toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(read(spark, large_sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
