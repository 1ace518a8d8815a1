"""Tests for predicting article categories and subcategories from text."""

from coldslate.operators.labelling import ArticleClassifier
from coldslate.plans import dataset
from coldslate.schemas import CATALOGUE
from tests.support.compare import make_dataframe, rows

PREDICTIONS = ("item_id", "predicted_category", "predicted_subcategory")


def test_out_of_vocabulary_text_falls_back_to_most_frequent_label_pair(
    spark, either_scale
):
    train_rows = [
        ("N1", "sports", "golf", "Birdie on the green", None),
        ("N2", "news", "weather", "Rain on the way", "Storms too"),
        ("N3", "news", "weather", None, None),
        ("N4", "finance", None, "Markets", None),
    ]
    test_rows = zip(
        "abcd", ["GREEN, birdie!", None, None, "Markets"], [None, "storms", None, ""]
    )
    test_df = make_dataframe(
        spark, test_rows, "item_id string, title string, abstract string"
    )
    predictions_df = ArticleClassifier.fit(
        make_dataframe(spark, train_rows, CATALOGUE)
    ).predict(test_df)
    expected = [
        ("a", "sports", "golf"),
        *((item_id, "news", "weather") for item_id in "bcd"),
    ]
    assert rows(predictions_df, *PREDICTIONS) == expected
    untrained_predictions_df = ArticleClassifier.fit(
        make_dataframe(spark, [], CATALOGUE)
    ).predict(test_df)
    assert rows(untrained_predictions_df, *PREDICTIONS) == [
        (item_id, None, None) for item_id in "abcd"
    ]


def test_classify_new_articles_meets_accuracy_threshold(spark, large_folder):
    predictions_pdf = (
        dataset.classify_new_articles(spark, large_folder).toPandas().dropna()
    )
    is_correct = predictions_pdf.eval(
        "category == predicted_category and subcategory == predicted_subcategory"
    )
    assert len(predictions_pdf) > 100 and is_correct.mean() >= 0.75
