import numpy as np
import pytest

from hopgraph.llm.language_id import (
    NgramHasher,
    identify_language,
    train_language_model,
)
from hopgraph.llm.texts import Texts
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic languages. The first two use the same letters in a different order.
LANGUAGE_SYLLABLES = {
    "aa": ["ka", "lo", "mis"],
    "bb": ["ak", "ol", "sim"],
    "cc": ["да", "нет", "猫"],
}


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        padded = f"   {text}   "
        return {padded[i : i + n] for i in range(len(text) + 3) for n in (1, 2, 3)}

    [(matrix, has_letters)] = NgramHasher(bits=20).presence(
        Texts.of(["Banana,bread", "bandana", "12"])
    )
    left = extract_ngrams("banana bread")
    right = extract_ngrams("bandana")
    n_common = len(left & right)
    assert np.array_equal(
        matrix[:2] @ matrix[:2].T, [[len(left), n_common], [n_common, len(right)]]
    )
    assert has_letters.tolist() == [True, True, False]


def test_identifies_common_and_rare_languages_in_unseen_text(spark):
    labels = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 3
    rows = [
        (n, generate_text(n, 30, LANGUAGE_SYLLABLES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [rows[0], (None, "kalo", "aa"), (500, None, "bb"), (501, "kalo", None)]
    train_df = with_conflicting_columns(make_df(spark, rows, SCHEMA), "rank")
    model = train_language_model(train_df, max_rows=150, n_landmarks=24)
    test_rows = [
        (0, generate_text(-n, n, LANGUAGE_SYLLABLES[lang]), lang)
        for lang in LANGUAGE_SYLLABLES
        for n in (3, 30, 30_000)
    ]
    predictions = identify_language(make_df(spark, test_rows, SCHEMA), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1 for row in predictions
    )

    edge_cases_df = with_conflicting_columns(
        make_df(spark, [(1, "12 + 3 = 15 😀"), *make_edge_case_rows()]), "score"
    )
    for row in identify_language(edge_cases_df, model).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in LANGUAGE_SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize("rows", [[], [(1, "123", "aa"), (2, "abc", None)]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs_df = make_df(spark, rows, SCHEMA)
    predictions = identify_language(docs_df, train_language_model(docs_df)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * len(
        rows
    )
