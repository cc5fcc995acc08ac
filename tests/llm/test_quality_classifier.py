import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.corpus import create_docs_df, junk, edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.llm.labellers import ABSTAIN, GOOD, JUNK, fit_label_model
from tillhouse.llm.quality_classifier import classify_quality, train_quality_model


def test_expectation_maximisation_recovers_known_accuracies():
    rng = np.random.default_rng(6)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.55])
    accuracy_on_junk = np.array([0.6, 0.9, 0.8, 0.4, 0.5])
    is_good = rng.random((60_000, 1)) < 0.8
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.03)
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good[:, 0]).mean() > (
        majority_preds == is_good[:, 0]
    ).mean()


def test_predictions_match_held_out_labels(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    labelled_df = queries.quality_classifier(spark, data_dir).join(labels_df, "doc_id")
    predictions = rows(labelled_df, "quality", "kept")
    assert np.mean([kept for is_good, kept in predictions if is_good]) >= 0.99
    assert np.mean([kept for is_good, kept in predictions if not is_good]) <= 0.05


def test_model_trained_on_sample_classifies_unseen_and_edge_case_rows(spark):
    training_rows = [(n, junk(n) if n % 5 == 0 else prose(n)) for n in range(400)]
    duplicates = [(1000 + n, junk(0)) for n in range(400)]
    model = train_quality_model(
        create_docs_df(spark, training_rows + duplicates + edge_case_rows()),
        sample_texts=250,
    )
    assert model.labels.good_share == pytest.approx(0.8, abs=0.02)

    test_rows = [
        (n, junk(n + 5000) if n < 40 else prose(n + 5000)) for n in range(80)
    ] + edge_case_rows()
    predictions = classify_quality(create_docs_df(spark, test_rows), model).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(test_rows)
    assert [predictions_by_id[n].kept for n in range(80)] == [False] * 40 + [True] * 40
    assert [predictions_by_id[n].score for n in (900, 901, 902)] == [0, 0, 0]
    assert all(predictions_by_id[n].kept for n in (None, 904, 906, -908))


def test_clean_corpus_has_no_rejections(spark):
    docs_df = create_docs_df(spark, [(n, prose(n, 3 + n)) for n in range(150)])
    assert rows(classify_quality(docs_df).where("NOT kept")) == []


def test_empty_input_returns_empty_result(spark):
    assert classify_quality(create_docs_df(spark, [])).collect() == []
