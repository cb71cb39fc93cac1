from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from hopgraph.llm.tables import SCHEMAS
from hopgraph.llm.unigram import decode_tokens, load_tokenizer
from hopgraph.plans.scratch import shared_folder
from tests.graphs import collect_by_id
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {n: generate_text(n, 100 + n) for n in range(40)}
# Synthetic low-quality documents, followed by a synthetic case for each downstream stage.
LOW_QUALITY_DOCS = {
    n: generate_text(n, 60 + n).replace(" ", "$$$ ") for n in range(40, 60)
}
CASES = {
    100: replace_words(CLEAN_DOCS[5], 1, 1),
    101: CLEAN_DOCS[6],
    102: f"{generate_text(102, 50)} a {PASSAGE}",
    103: f"{generate_text(103, 50)} b {PASSAGE}",
    104: PASSAGE,
    105: f"{generate_text(105, 80)} {ITEM}",
}


def documents(spark, rows):
    records = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return make_df(spark, records, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, int(n in CLEAN_DOCS), 0) for n in (*range(0, 60, 2), *range(1, 40, 4))
    ]
    documents(spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | CASES).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_data(spark, corpus_dir):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_scratch_dirs = set(shared_dir.glob("scratch-*"))
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    texts = collect_by_id(
        decode_tokens(tokens_df, load_tokenizer()).select("doc_id", "decoded")
    )
    assert texts == CLEAN_DOCS | {
        102: CASES[102],
        103: CASES[103].removesuffix(PASSAGE),
    }
    assert len(set(shared_dir.glob("scratch-*")) - existing_scratch_dirs) == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_clean_rows(spark, corpus_dir, name, stage):
    rows = [*CLEAN_DOCS.items(), *CASES.items(), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "others", "score", "n_removed", "contaminated"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    output_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert all(set(row[5:]) == {"mine"} for row in output_rows)
    assert all((row.n_chars or 0) == len(row.text or "") for row in output_rows)
    expected = [
        *CLEAN_DOCS.items(),
        *(() if name == "quality_classifier" else make_edge_case_rows()),
    ]
    assert set(expected) <= {(row.doc_id, row.text) for row in output_rows}


def test_all_stages_handle_empty_table(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus_dir).collect() == []
