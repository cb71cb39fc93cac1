from collections import Counter

from hopgraph.llm.paragraph_dedup import remove_repeated_passages
from tests.llm.brute_force import min_component_ids, repeated_positions, shingles
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_keeps_near_duplicate_paragraphs_only_in_first_document(spark, at_any_size):
    def make_paragraph(n, k):
        return replace_words(generate_text((n + k) % 5, 120), n, n % 4) + "\n"

    lines_by_doc = {
        n: [
            make_paragraph(n, 0),
            f"{generate_text(-n - 1, 60)}\n",
            make_paragraph(n, 2),
        ]
        for n in range(10, 50)
    }
    paragraphs = [(n, line) for n, lines in lines_by_doc.items() for line in lines]
    min_doc_ids = dict(
        zip(
            paragraphs,
            min_component_ids([(n, shingles(line, 5)) for n, line in paragraphs]),
        )
    )
    docs_df = make_df(
        spark,
        [
            (n, "A short heading\n" + "".join(lines))
            for n, lines in lines_by_doc.items()
        ],
    )
    result = remove_repeated_passages(docs_df, verbatim=False).collect()
    assert {row.doc_id: row.text for row in result} == {
        n: "A short heading\n"
        + "".join(line for line in lines if min_doc_ids[n, line] == n)
        for n, lines in lines_by_doc.items()
    }
    assert 20 < sum(min_id < n for (n, _), min_id in min_doc_ids.items()) < 75


def test_removes_passages_within_and_across_lines_and_handles_edge_cases(spark):
    passage = [f"Word{i}" for i in range(50)]
    multiline_passage = "".join(
        word.lower() + " \n"[i % 7 == 0] for i, word in enumerate(passage)
    )
    rows = [
        (1, f"{generate_text(1, 80)} a {' '.join(passage)} a {generate_text(2, 80)}"),
        (2, f"{generate_text(3, 80)} b {' '.join(passage)} b {generate_text(4, 80)}"),
        (3, f"c {multiline_passage}c"),
        (4, f"{generate_text(5, 80)} {' '.join(passage[1:])} d"),
        (5, f"{generate_text(6, 60)}\n" * 2),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, rows), "n_removed")
    ).collect()
    tokenized_docs = [
        (doc_id, split_words((text or "").lower())) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, *split_words((row.text or "").lower())) for row in result
    ) == Counter(
        (doc_id, *(word for i, word in enumerate(words) if i not in removed_positions))
        for (doc_id, words), removed_positions in zip(
            tokenized_docs, repeated_positions(tokenized_docs, 50)
        )
    )
    unchanged = Counter((row.doc_id, row.text) for row in result if not row.n_removed)
    assert unchanged == Counter(row for row in rows if row[0] not in (2, 3))
    assert {row.version for row in result} == {"mine"}


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).count() == 0
