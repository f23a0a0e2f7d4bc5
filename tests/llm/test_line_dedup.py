from __future__ import annotations

import random
import time

from hypothesis import example, given
from hypothesis import strategies as st

from forgelens.llm.line_dedup import (
    AlignmentTarget,
    hash_lines,
    find_overlapping_pairs,
    remove_shared_lines,
)
from forgelens.llm.line_runs import minimal_runs
from forgelens.llm.patience import align
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import collect_multiset

A, B, C, D = (prose(seed, 20) for seed in range(4))
LINES = st.lists(st.integers(0, 6), max_size=25)


def make_aligned_document(later, lengths, earlier) -> AlignmentTarget:
    """Align ``later`` against the first occurrence of each shared run of lines in ``earlier``."""
    length_by_line = dict(zip(later, lengths))
    starts, _, runs = minimal_runs(
        earlier, [length_by_line.get(line, 50) for line in earlier], 50
    )
    first_positions = dict(sorted(zip(runs.tolist(), starts.tolist()), reverse=True))
    document = AlignmentTarget(later, lengths, 50)
    shared_runs = first_positions.keys() & minimal_runs(later, lengths, 50)[2].tolist()
    document.align_with((first_positions[run], run) for run in shared_runs)
    return document


def test_reversed_lines_and_long_blank_runs_avoid_quadratic_time():
    lines = list(range(20_000))
    blanks = [1, *[0] * 20_000, 2]
    start_time = time.process_time()
    assert (
        len(make_aligned_document(lines[::-1], [50] * 20_000, lines).removed) == 20_000
    )
    assert (
        len(
            make_aligned_document(
                blanks, [50 * bool(line) for line in blanks], blanks
            ).removed
        )
        == 20_002
    )
    assert time.process_time() - start_time < 5


def test_overlapping_pairs_contain_only_shared_hashes_and_ignore_isolated_short_lines(
    spark,
):
    rows = [
        (0, "\n".join(["Home", *(prose(n, 20) for n in range(2000))])),
        (1, f"Home\nown\n{B}"),
    ]
    rows += [(n, f"Home\npage {n}") for n in range(2, 100)]
    pairs = find_overlapping_pairs(hash_lines(documents(spark, rows), 50), 8)
    assert collect_multiset(pairs.selectExpr("key.doc_id", "size(hashes)")) == {
        (1, 1): 1
    }


def test_patience_diff_prefers_unique_anchors_over_longest_match():
    assert align("..X", "X..") == [(2, 0)]
    assert align("aXbYc", "XbZYc") == [(1, 0), (2, 1), (3, 3), (4, 4)]


@given(LINES, LINES)
def test_alignment_pairs_equal_items_in_order(a, b):
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and bool(pairs) == bool(set(a) & set(b))
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


@given(LINES, LINES)
def test_removes_all_shared_long_lines_and_short_lines_only_in_common_blocks(
    later, earlier
):
    lengths = [50 if line < 2 else 20 for line in later]
    document = make_aligned_document(later, lengths, earlier)
    block_positions = {
        position
        for start in range(len(later))
        for stop in range(start + 1, len(later) + 1)
        if sum(lengths[start:stop]) >= 50 and bytes(later[start:stop]) in bytes(earlier)
        for position in range(start, stop)
    }
    long_line_positions = {
        position for position in block_positions if lengths[position] == 50
    }
    assert long_line_positions <= document.removed <= block_positions


def find_common_block_positions(later, lengths, earlier) -> set[int]:
    """Find line positions in runs of 50+ characters shared with ``earlier``, by brute force."""
    return {
        position
        for start in range(len(later))
        for stop in range(start + 1, len(later) + 1)
        if sum(lengths[start:stop]) >= 50 and bytes(later[start:stop]) in bytes(earlier)
        for position in range(start, stop)
    }


@given(LINES, LINES)
@example([2, 3, 4], [2, 5, 3, 5, 4, 2, 3, 4, 5, 4])
def test_removes_common_block_when_its_lines_also_align_separately(later, earlier):
    lengths = [(0, 50, 20, 20, 20, 5, 45)[line] for line in later]
    document = make_aligned_document(later, lengths, earlier)
    assert document.removed == find_common_block_positions(later, lengths, earlier)


def test_removes_duplicate_block_of_short_lines_first_seen_separately(any_spark):
    footer = [letter * 20 for letter in "xyz"]
    texts = [f"{prose(n, 20)}\n{line}" for n, line in enumerate(footer)]
    texts += ["\n".join([prose(n, 20), *footer]) for n in range(3, 15)]
    result = remove_shared_lines(documents(any_spark, enumerate(texts)))
    expected = {n: text if n <= 3 else prose(n, 20) for n, text in enumerate(texts)}
    assert collect_by_id(result, "text") == expected


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_lengths = (0, 50, 20, 20, 20, 5, 45, 60, 12)
    lines = [str(line_id) * length for line_id, length in enumerate(line_lengths)]
    line_ids_by_doc = [
        rng.choices(range(len(lines)), k=rng.randint(1, 12)) for _ in range(120)
    ]
    expected = {}
    for doc_id, line_ids in enumerate(line_ids_by_doc):
        lengths = [line_lengths[line_id] for line_id in line_ids]
        block_positions = [
            find_common_block_positions(line_ids, lengths, earlier)
            for earlier in line_ids_by_doc[:doc_id]
        ]
        expected[doc_id] = sorted(set().union(*block_positions))
    docs = documents(
        spark,
        enumerate(
            "\n".join(lines[n] for n in line_ids) for line_ids in line_ids_by_doc
        ),
    )
    assert collect_by_id(remove_shared_lines(docs), "removed_lines") == expected


def test_removes_duplicate_blocks_from_later_document(any_spark):
    verse = "a short line of verse\nand another after it\nand a third to end"
    rows = [
        (1, f"{A}\n\nYes.\n{B}\n{verse}"),
        (2, f"{C}\n{A}\n\nYes.\nown"),
        (3, f"Yes.\n{D}\n\nand another after it"),
        (4, f"  {B}\r\nmoved\n{A}\nrepeated\n{A}"),
        (5, f"start\n{verse}\nend"),
        (6, f"{A}\n\nYes.\n{B}\n{verse}"),
    ]
    result = remove_shared_lines(documents(any_spark, rows))
    changed = {2: f"{C}\nown", 4: "moved\nrepeated", 5: "start\nend", 6: ""}
    assert collect_by_id(result, "text") == dict(rows) | changed
    assert collect_by_id(result, "removed_lines")[2] == [1, 2, 3]


def test_deduplicates_frequent_and_rare_lines_consistently(any_spark):
    rng = random.Random(0)
    lines = [prose(seed, 20) for seed in range(150)]
    lines_by_doc = [
        [lines[0]] * (n % 3 == 0) + rng.choices(lines, k=5) for n in range(90)
    ]
    lines_by_doc.append(rng.choices(lines, k=5000))
    seen, expected = set(), {}
    for doc_id, doc_lines in enumerate(lines_by_doc):
        expected[doc_id] = "\n".join(line for line in doc_lines if line not in seen)
        seen.update(doc_lines)
    docs = documents(any_spark, enumerate(map("\n".join, lines_by_doc)))
    assert (
        collect_by_id(remove_shared_lines(docs, rare_documents=3), "text") == expected
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, A),
        (4, A),
        (5, A),
        (5, A),
        (5, B),
        (None, A),
    ]
    docs = documents(spark, rows)
    result = remove_shared_lines(docs)
    assert result.columns == docs.columns
    expected = [
        (doc_id, "" if (doc_id, text) == (5, A) else text, "removed")
        for doc_id, text in rows
    ]
    assert collect_multiset(result, "doc_id", "text", "removed") == collect_multiset(
        expected
    )
    assert not remove_shared_lines(documents(spark, [])).count()
