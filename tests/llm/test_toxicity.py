"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_df,
    is_held_out,
    generate_random_words,
    read,
    write_tables,
)
from windrow.llm import jobs
from windrow.llm.folding import fold
from windrow.llm.lexicon import Lexicon, LexiconMatcher, starter_lexicon
from windrow.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

STARTER_MODEL = ToxicityModel(starter_lexicon())


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200bi\u0336ot", "idiot"),
        ("$tup!d!!!", "stupid"),
        ("10s3r", "loser"),
        ("worthle$$", "worthless"),
        ("tr@sh$$$", "trash"),
        ("you,moron\n(really)", "you moron really"),
    ],
)
def test_normalizes_obfuscated_words(disguised, plain):
    assert fold(disguised) == fold(plain)


def test_normalization_preserves_numbers_and_accents():
    assert fold("455 $5 año") == "455 5 año"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("trash", [1.0]),
        ("Trash, trash!", [1.0, 1.0]),
        ("trashy, ashtrash", []),
        ("a trash can of trash", [1.0]),
        ("trash cannot", [1.0]),
        ("take out trash", []),
        ("dimness, dim, dimwit", [0.25, 0.25, 0.75]),
        ("shut   up", [0.5]),
        ("", []),
    ],
)
def test_matcher_handles_words_stems_phrases_and_exceptions(text, weights):
    terms = {"trash": 1.0, "dim*": 0.25, "dimwit": 0.75, "shut up": 0.5}
    matcher = LexiconMatcher(Lexicon.of(terms, ["trash can", "take out trash"]))
    assert [weight for _, weight in matcher.find(fold(text))] == weights


def test_empty_lexicon_matches_nothing_and_empty_term_raises():
    assert LexiconMatcher(Lexicon.of({})).find("anything") == []
    with pytest.raises(ValueError, match="no letter"):
        Lexicon.of({"*": 1.0})


def test_score_increases_with_toxic_term_density_over_full_text(spark):
    filler = " ".join(generate_random_words(20_000, seed=1))
    rows = [
        (1, "you idiot"),
        (2, f"you idiot {filler}"),
        (3, filler + " idiot" * 500),
        (4, filler),
    ]
    scores = dict(
        count_rows_by(
            score_toxicity(make_df(spark, rows), STARTER_MODEL), "doc_id", "score"
        ).keys()
    )
    assert scores[4] < scores[2] < DEFAULT_THRESHOLD < scores[3] < scores[1] <= 1


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark):
    docs_df = make_df(spark, [*EDGE_CASE_DOCUMENTS, (None, "what a m0r0n")])
    filtered_df = drop_toxic(docs_df, STARTER_MODEL)
    assert count_rows_by(filtered_df, *docs_df.columns) == count_rows_by(
        make_df(spark, EDGE_CASE_DOCUMENTS), *filtered_df.columns
    )
    assert drop_toxic(make_df(spark, []), STARTER_MODEL).count() == 0


def test_fit_learns_stems_and_is_robust_to_duplicates(spark):
    rng = random.Random(0)
    vocabulary = generate_random_words(400, seed=2)

    def generate_text(n_insults: int) -> str:
        suffixes = (rng.choice("abcdefgh") for _ in range(n_insults))
        words = rng.choices(vocabulary, k=60) + [
            f"grobz{suffix}" for suffix in suffixes
        ]
        return " ".join(rng.sample(words, len(words)))

    train_rows = [(generate_text(0), 0) for _ in range(200)] + [
        (generate_text(2), 1) for _ in range(30)
    ]
    train_rows += [("harmless bystander words grobza", 1)] * 500 + [
        (None, 1),
        ("", 0),
        ("grobzb", None),
    ]
    model = fit_toxicity(spark.createDataFrame(train_rows, "text string, toxic int"))
    test_rows = [
        (1, f"{generate_text(0)} grobzunseen"),
        (2, "harmless bystander words"),
        (3, generate_text(0)),
    ]
    assert count_rows_by(drop_toxic(make_df(spark, test_rows), model), "doc_id") == {
        (2,): 1,
        (3,): 1,
    }


def test_fit_on_empty_input_returns_starter_model(spark):
    assert (
        fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
        == STARTER_MODEL
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [is_held_out(doc_id, 4) for doc_id in range(200)]
    documents = [
        (doc_id, " ".join(generate_random_words(30, doc_id) + ["grobz"] * held_out))
        for doc_id, held_out in enumerate(held_out_mask)
    ]
    labels = [*enumerate(map(int, held_out_mask)), (None, 1), (0, None)]
    data_dir = write_tables(
        tmp_path, documents=documents + EDGE_CASE_DOCUMENTS, labels=labels
    )
    scores_df = jobs.toxicity_scores(spark, data_dir)
    expected = {(True, 0): 0, (False, 0): 0}
    for doc_id, _ in documents + EDGE_CASE_DOCUMENTS:
        expected[is_held_out(doc_id, 4), 0] += 1
    assert count_rows_by(scores_df, "held_out", "predicted") == expected


def test_precision_and_recall_on_held_out_documents(spark, fleet_dir):
    scores_pdf = jobs.toxicity_scores(spark, fleet_dir).toPandas()
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(
        read(fleet_dir, "labels").to_pandas()
    )
    true_positives = (eval_pdf.predicted & eval_pdf.toxic).sum()
    assert (
        true_positives >= 0.85 * eval_pdf.toxic.sum() > 0
        and true_positives >= 0.95 * eval_pdf.predicted.sum()
    )
