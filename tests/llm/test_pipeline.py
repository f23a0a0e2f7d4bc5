from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import collect_by_id, write_data_folder, documents, prose
from tests.support import collect_multiset


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, tmp_path):
    # The low-quality text is synthetic test data.
    texts = {n: prose(n, 300) for n in range(40)}
    texts |= {n: prose(n, 300).upper().replace(" ", "!! ") for n in range(40, 60)}
    texts |= {
        70: f"{texts[1]}\n{prose(70, 300)}",
        71: texts[2],
        72: texts[3].replace(" ", "  "),
    }
    texts[73] = f"{prose(73, 300)} {prose(99, 20)}"
    rows = [(n, text, "web", len(text)) for n, text in texts.items()]
    labels = [(n, int(n < 40)) for n in range(50)]
    folder = write_data_folder(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, prose(99, 20))]
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    expected = {n: texts[n] for n in range(40)} | {70: prose(70, 300)}
    assert collect_multiset(mixed_df) == collect_multiset(
        (n, text, "web", len(text), 1) for n, text in expected.items()
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", "a"),
        *[(3, prose(3, 50), None)] * 2,
        (None, "no id", "a"),
    ]
    docs = documents(spark, rows, ", source string")
    folder = write_data_folder(tmp_path)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        ids_by_stage[name] = collect_multiset(result, "doc_id")
    all_ids = collect_multiset(row[:1] for row in rows)
    assert (
        ids_by_stage["quality"]
        == ids_by_stage["line_dedup"]
        == ids_by_stage["decontamination"]
        == all_ids
    )
    assert (
        ids_by_stage["near_dedup"] == collect_multiset([(1,), (3,), (None,)])
        and ids_by_stage["mixing"]
    )


def test_drops_near_duplicate_when_line_dedup_leaves_only_changed_line(spark, tmp_path):
    lines = [prose(n, 30) for n in range(60)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[:-1], lines[-1] + " more"]))]
    rows.append((3, f"{lines[0]}\n{prose(99, 30)}"))
    docs = documents(spark, rows)
    folder = write_data_folder(tmp_path, documents=rows)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, folder)
    assert collect_by_id(docs, "text") == {1: rows[0][1], 3: prose(99, 30)}


def test_long_texts_are_fully_scanned_and_thresholds_are_inclusive(spark, tmp_path):
    # The third document contains four of the benchmark item's five shingles.
    item, line = "a b c d e f g h i", "x" * 50
    suffixes = [
        f"\n{line}\n{line[1:]}",
        f"\n{line[1:]}\n{line}",
        f" {item[:-2]}",
        f" {item[:-4]}",
    ]
    rows = [(n, prose(n, 50_000) + suffix, "web") for n, suffix in enumerate(suffixes)]
    mixed_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=rows, benchmark=[(1, item)])
    )
    assert collect_by_id(mixed_df, "text") == {
        0: rows[0][1],
        1: rows[1][1][:-51],
        3: rows[3][1],
    }


def test_empty_corpus(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_data_folder(tmp_path)).count()
