import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallycast.operators import encoding, splits
from tallycast.operators.encoding import Preprocessor
from tallycast.workspace import create_small_df
from tests.support import (
    hash_ids,
    to_sorted_pandas,
    reference_train_test_split,
    collect_sorted_rows,
)

FEATURE_SCHEMA = "`size.cm` double, flat int, colour string, fragile boolean"


@pytest.mark.parametrize("n_rows", [0, 1, 5, 6, 3001])
def test_holdout_is_first_20_percent_in_hash_order(spark, n_rows):
    _, expected = reference_train_test_split(pd.DataFrame({"id": range(n_rows)}), "id")
    _, test_df = splits.get_train_and_test(
        splits.train_test_split(spark.range(n_rows), "id")
    )
    assert to_sorted_pandas(test_df).id.tolist() == expected.id.tolist()


def test_holdout_splits_duplicate_ids_at_boundary_exactly(spark):
    min_hash_id = int(hash_ids(pd.Series(range(10))).idxmin())
    ids_df = spark.range(10_000).select(
        F.when(F.col("id") < 10, F.col("id")).otherwise(min_hash_id).alias("id")
    )
    holdout = splits.Holdout.of(ids_df, "id")
    test_counts_df = (
        ids_df.groupBy("id")
        .count()
        .select("id", holdout.test_copies(F.col("count")).alias("n"))
    )
    assert collect_sorted_rows(test_counts_df.where("n > 0")) == [(min_hash_id, 2000)]


def test_stable_split_preserves_assignments_as_table_grows(spark):
    before, after = (
        to_sorted_pandas(splits.stable_split(spark.range(n), "id"))
        for n in (1000, 10_000)
    )
    assert after.is_test[:1000].equals(before.is_test)
    assert after.is_test.mean() == pytest.approx(0.2, abs=0.02)


def test_remainder_rows_of_each_class_go_to_first_folds(spark):
    df = spark.range(9).withColumn("rare", F.col("id") >= 7)
    assert to_sorted_pandas(splits.with_folds(df, ["id"], 4)).fold.tolist() == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    stratified = to_sorted_pandas(splits.with_folds(df, ["id"], 4, stratify_by="rare"))
    assert stratified.fold.tolist() == [0, 0, 1, 1, 2, 2, 3, 0, 1]


def test_cross_val_predict_excludes_held_out_fold_from_training(spark):
    def fit_and_predict(train_df, test_df):
        return test_df.withColumn(
            "seen", F.lit(sorted(row.fold for row in train_df.collect()))
        )

    predictions_df = splits.cross_val_predict(
        spark.range(3).toDF("fold"), fit_and_predict
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, [1, 2]),
        (1, [0, 2]),
        (2, [0, 1]),
    ]


def test_label_encoding_uses_sorted_order_and_round_trips(spark):
    def create_departments_df(*names):
        return create_small_df(spark, zip(names), "name string")

    codes_df = encoding.build_label_codes(
        create_departments_df("Sales", "HR", "IT", "HR", None), "name", "code"
    )
    encoded_df = encoding.label_encode(
        create_departments_df("Sales", "Legal"), codes_df
    )
    assert collect_sorted_rows(codes_df) == [("HR", 0), ("IT", 1), ("Sales", 2)]
    assert collect_sorted_rows(encoded_df) == [("Legal", None), ("Sales", 2)]
    assert collect_sorted_rows(
        encoding.label_decode(encoded_df.select("code"), codes_df)
    ) == [(None, None), (2, "Sales")]


def test_saved_preprocessor_handles_missing_and_unseen_values(spark, folder):
    train_df = create_small_df(
        spark, [(1.0, 7, "red", True), (3.0, 7, "blue", None)], FEATURE_SCHEMA
    )
    Preprocessor.fit(train_df).save(folder)
    preprocessor = Preprocessor.load(folder)

    test_df = create_small_df(
        spark, [(5.0, 9, "red", False), (None, None, "pink", True)], FEATURE_SCHEMA
    )
    assert preprocessor.feature_names() == [
        "size.cm",
        "flat",
        "colour_blue",
        "colour_red",
        "fragile_true",
    ]
    vectors_df = test_df.select(preprocessor.vector().alias("vector"))
    assert collect_sorted_rows(vectors_df) == [([0, 0, 0, 0, 1],), ([3, 0, 0, 1, 0],)]


def test_preprocessor_rejects_high_cardinality_categorical_column(spark):
    ids_df = spark.range(encoding.MAX_MODEL_FEATURES + 1).select(
        F.col("id").cast("string")
    )
    with pytest.raises(ValueError, match="label-encode"):
        Preprocessor.fit(ids_df).vector()
