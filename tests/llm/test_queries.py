"""Check corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hopgraph.llm import queries
from tests.duck import assert_matches_sql
from tests.graphs import collect_by_id, read_table_rows
from tests.llm.brute_force import repeated_positions
from tests.llm.corpora import split_words

CLASSIFIER_CASES = [
    (queries.toxicity, "labels", "toxic", 0, 5),
    (queries.quality_classifier, "labels", "quality", 1, 3),
    (queries.language_id, "documents", "lang", 2, 4),
]


@pytest.fixture(scope="module")
def texts(medium_dir):
    return {
        doc_id: text for doc_id, text, *_ in read_table_rows(medium_dir, "documents")
    }


def test_warc_round_trip_matches_sql(spark, medium_dir):
    result = queries.warc_round_trip(spark, medium_dir)
    assert_matches_sql(result, medium_dir, queries.WARC_ROUND_TRIP_SQL)


def test_base_metrics_match_sql(spark, medium_dir):
    result = queries.quality_rules(spark, medium_dir).drop("kept")
    assert_matches_sql(result, medium_dir, queries.BASE_METRICS_SQL)


def test_near_dedup_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_dedup(spark, medium_dir), medium_dir, queries.NEAR_DEDUP_SQL
    )


def test_suffix_dedup_matches_brute_force(spark, small_dir):
    docs = [
        (doc_id, text.encode())
        for doc_id, text, *_ in read_table_rows(small_dir, "documents")
    ]
    assert collect_by_id(queries.suffix_dedup(spark, small_dir)) == {
        doc_id: (
            len(text),
            len(removed),
            sum(pos - 1 not in removed for pos in removed),
            hashlib.sha256(
                bytes(b for pos, b in enumerate(text) if pos not in removed)
            ).hexdigest(),
        )
        for (doc_id, text), removed in zip(docs, repeated_positions(docs, 50))
    }


def test_paragraph_dedup_removes_duplicates_and_preserves_unique_documents(
    spark, medium_dir, texts
):
    result = collect_by_id(
        queries.paragraph_dedup(spark, medium_dir).select("doc_id", "text")
    )
    tokenized_docs = [
        (doc_id, split_words(text.encode().lower().decode()))
        for doc_id, text in texts.items()
    ]
    long_repeats, short_repeats = (
        repeated_positions(tokenized_docs, width) for width in (50, 15)
    )
    assert any(long_repeats) and not all(short_repeats)
    for (doc_id, words), long_positions, short_positions in zip(
        tokenized_docs, long_repeats, short_repeats
    ):
        assert len(split_words(result[doc_id])) <= len(words) - len(long_positions)
        assert short_positions or result[doc_id] == texts[doc_id]


def test_tokenizer_round_trips_every_document(spark, medium_dir, texts):
    result = queries.piece_round_trip(spark, medium_dir).where(
        "round_trip AND n_tokens > 0"
    )
    assert result.count() == len(texts)


def test_decontamination_flags_exactly_the_documents_with_benchmark_items(
    spark, medium_dir, texts
):
    items = read_table_rows(medium_dir, "benchmark")
    matches = collect_by_id(
        queries.decontamination(spark, medium_dir).select("doc_id", "matches.item_id")
    )
    assert matches == {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(matches.values())


@pytest.mark.parametrize(
    ("query", "table", "column", "fold", "n_folds"), CLASSIFIER_CASES
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, table, column, fold, n_folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    label_table = pq.read_table(f"{medium_dir}/{table}.parquet")
    labels = dict(
        zip(label_table["doc_id"].to_pylist(), label_table[column].to_pylist())
    )
    result = {row.doc_id: row for row in query(spark, medium_dir).collect()}
    assert all(
        row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
        for doc_id, row in result.items()
    )
    prediction_col = "lang_pred" if column == "lang" else "predicted"
    is_correct = [
        result[doc_id][prediction_col] == label
        for doc_id, label in labels.items()
        if is_held_out(doc_id)
    ]
    assert sum(is_correct) > 0.96 * len(is_correct)

    shutil.copyfile(f"{medium_dir}/documents.parquet", tmp_path / "documents.parquet")
    corrupted_labels = [
        max(labels.values()) if is_held_out(doc_id) else label
        for doc_id, label in labels.items()
    ]
    column_index = label_table.schema.get_field_index(column)
    corrupted_table = label_table.set_column(
        column_index, column, pa.array(corrupted_labels, label_table[column].type)
    )
    pq.write_table(corrupted_table, tmp_path / f"{table}.parquet")
    scores = collect_by_id(query(spark, str(tmp_path)).select("doc_id", "score"))
    assert scores == pytest.approx(
        {doc_id: row.score for doc_id, row in result.items()}, abs=1e-4
    )
