"""Tests for the spam filter. All messages are synthetic."""

import math

import pytest

from tallycast.models.bayes import NaiveBayes
from tallycast.plans import spam
from tallycast.workspace import create_small_df
from tests.support import collect_sorted_rows, write_table

LINES = [
    'ham\t"lunch at noon?\n\tsee ""you"""',
    "spam\tWIN a free prize",
    "unsure\tlunch prize",
]


def test_naive_bayes_scores_match_hand_computed_values(spark):
    rows = [("ham", "lunch"), ("spam", "win WIN"), ("spam", None), ("other", "ignored")]
    model = NaiveBayes.fit(
        create_small_df(spark, rows, "kind string, text string"),
        "text",
        "kind",
        spam.CLASSES,
    )
    messages_df = create_small_df(
        spark, [(1, "Lunch, lunch? new"), (2, "ignored")], "id int, text string"
    )
    assert collect_sorted_rows(model.classify(messages_df, ["id"], "text")) == [
        pytest.approx(
            (
                1,
                2,
                math.log(1 / 3 * (2 / 3) ** 2),
                math.log(2 / 3 * (1 / 4) ** 2),
                "ham",
            )
        ),
        pytest.approx((2, 0, math.log(1 / 3), math.log(2 / 3), "spam")),
    ]


def test_saved_model_trained_on_files_without_ids_classifies_new_messages(
    spark, tmp_path, folder
):
    path = tmp_path / "messages.tsv"
    path.write_text("\n".join(LINES * 20))
    report_df = spam.run_spam_filter(
        spark, str(path), folder.path, "spam_label string, message string"
    )
    macro_avg = report_df.filter("class_name = 'macro avg'").first()
    assert (macro_avg.support, macro_avg.f1_score, macro_avg.accuracy) == (12, 1, 1)

    messages_df = create_small_df(
        spark, [(1, "a prize for free"), (2, "see you at 10")], "id int, text string"
    )
    predictions_df = NaiveBayes.load(folder / "model").classify(
        messages_df, ["id"], "text"
    )
    assert collect_sorted_rows(predictions_df.select("id", "predicted_label")) == [
        (1, "spam"),
        (2, "ham"),
    ]


def test_single_class_input_returns_empty_results(spark, tmp_path):
    columns = {
        "message_id": [1, 2, 3],
        "spam_label": ["ham", "ham", None],
        "message": ["hi", "hi", "hi"],
    }
    tables_dir = write_table(tmp_path, "messages", columns)
    assert spam.spam_term_model(spark, tables_dir).isEmpty()
    assert spam.spam_classify_new(spark, tables_dir).isEmpty()
    assert spam.spam_confusion_matrix(spark, tables_dir).isEmpty()
