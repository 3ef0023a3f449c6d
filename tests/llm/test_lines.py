import pytest

from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    run_duckdb_query,
    assign_random_ids,
)
from tests.support.spark import physical_plan
from touchline.llm import lines, queries


def brute_force_line_dedup(texts, min_lines=lines.MIN_LINES, min_chars=lines.MIN_CHARS):
    """Remove repeated lines by checking runs of up to ``2 * min_lines`` lines at every position, in id order."""
    seen, results = set(), []
    for doc_id in sorted(texts):
        doc_lines = texts[doc_id].split("\n")
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(doc_lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(non_blank)):
            for stop in range(
                start + 1, min(start + 2 * min_lines, len(non_blank)) + 1
            ):
                line_numbers, run = zip(*non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(line_numbers)
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        results.append((doc_id, deduped_text, sorted(removed)))
    return results


@pytest.mark.parametrize("min_lines, min_chars", [(1, 200), (3, 12), (4, 200)])
def test_removed_lines_match_brute_force(spark, chance, min_lines, min_chars):
    line_pool = [
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "e",
        "f",
        "",
        "  ",
        "a longer line",
        "middling",
    ]
    texts = [
        "\n".join(chance.choices(line_pool, k=chance.randint(1, 25))) for _ in range(80)
    ]
    texts = assign_random_ids(chance, [*texts, *texts[:5], "same\n" * 9])
    result_df = lines.remove_repeated_lines(
        make_documents_df(spark, texts), min_lines, min_chars
    )
    assert sorted_rows(result_df) == sorted_rows(
        brute_force_line_dedup(texts, min_lines, min_chars)
    )


def test_winnowing_selects_few_fingerprints_but_covers_every_window(spark):
    fingerprints_df = lines.winnow_fingerprints(
        make_documents_df(spark, {1: "\n".join(map(str, range(1000)))}), 5, 200
    )
    rows = fingerprints_df.select(
        lines.fingerprint_windows(5, 200).alias("windows")
    ).collect()
    assert len(rows) == pytest.approx(1000 * 2 / 6, rel=0.1)
    assert sorted(window[0].number for row in rows for window in row.windows) == list(
        range(996)
    )
    assert "Python" not in physical_plan(fingerprints_df)


def test_edge_case_rows(spark):
    run = "x\ny\nz"
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, f"{run}\n\nend"),
        (None, run),
        (5, long_text),
        (6, f"{long_text}\n!"),
    ]
    result_df = lines.remove_repeated_lines(
        make_documents_df(spark, rows).selectExpr(
            "*", "1 AS lines", "2 AS removed_lines"
        )
    )
    expected = [
        (1, None),
        (2, ""),
        (3, run),
        (4, "\nend"),
        (None, run),
        (5, long_text),
        (6, "!"),
    ]
    assert sorted_rows(result_df.drop("removed_lines")) == sorted_rows(
        [(*row, 1) for row in expected]
    )
    assert "Python" not in physical_plan(result_df)


def test_empty_input(spark):
    assert lines.remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_line_dedup(
        {
            row["doc_id"]: row["text"]
            for row in run_duckdb_query(data_dir, "FROM documents")
        }
    )
    assert sorted_rows(queries.deduplicated_lines(spark, data_dir)) == sorted_rows(
        [(*row, len(row[2])) for row in expected]
    )
