"""Employee attrition prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.scoring import map_values, threshold_label
from tallycast.models.boosting import LOGISTIC, BoostedModel, Boosting
from tallycast.models.training import feature_array
from tallycast.operators import metrics, splits
from tallycast.operators.columns import fill_missing, with_summary
from tallycast.operators.encoding import build_label_codes, label_encode
from tallycast.sources.delimited import read_csv_columns
from tallycast.sources.folders import Folder
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize

EMPLOYEE_SCHEMA = (
    "employee_id bigint, age double, department string, salary double, "
    "years_at_company double, job_satisfaction double, attrition string"
)
ATTRITION_CODES = {"No": 0, "Yes": 1}

# The employee id is included as a feature because it is a rough proxy for hire date.
ID = "employee_id"
FEATURES = (
    ID,
    "age",
    "department_code",
    "salary",
    "years_at_company",
    "job_satisfaction",
)
BOOSTING = Boosting(n_trees=100, learning_rate=0.1, max_depth=3)


def encode_employees(employees_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numerically encoded employees with a valid attrition label, and the department code mapping."""
    labelled_df = fill_missing(
        employees_df.filter(F.col("attrition").isin(*ATTRITION_CODES))
    )
    codes_df = build_label_codes(labelled_df, "department", "department_code")
    codes_df = codes_df.withColumn(
        "department_code", F.col("department_code").cast("int")
    )
    label = map_values(F.col("attrition"), ATTRITION_CODES).alias("attrition_code")
    return label_encode(labelled_df, codes_df).select(*FEATURES, label), codes_df


def run_attrition_model(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    boosting: Boosting = BOOSTING,
) -> DataFrame:
    """Fit a boosted classifier on an employee CSV and return attrition probabilities for the test set.

    Writes ``department_codes``, ``model``, ``confusion_matrix`` and ``scores``.
    """
    folder = Folder.at(spark, output_dir)
    encoded_df, codes_df = encode_employees(
        materialize(read_csv_columns(spark, input_path, EMPLOYEE_SCHEMA))
    )
    folder.write_table("department_codes", codes_df)
    train_df, test_df = splits.get_train_and_test(
        splits.train_test_split(encoded_df, ID)
    )
    model = BoostedModel.fit(
        train_df, ID, feature_array(FEATURES), "attrition_code", boosting, LOGISTIC
    )
    model.save(folder / "model")

    test_df = model.predict(test_df, feature_array(FEATURES), "probability").select(
        ID,
        F.col("attrition_code").alias("actual"),
        "probability",
        threshold_label(F.col("probability")).alias("predicted"),
    )
    test_df = materialize(test_df)
    folder.write_csv(
        "confusion_matrix", metrics.confusion_matrix(test_df, ATTRITION_CODES.values())
    )
    scores_df = test_df.agg(
        metrics.accuracy().alias("accuracy"), metrics.log_loss().alias("log_loss")
    )
    return with_summary(
        test_df, folder.write_json("scores", scores_df).select("accuracy")
    )


def employee_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees table with missing values filled and categorical columns label-encoded."""
    encoded_df, _ = encode_employees(read_table(spark, data_dir, "employees"))
    return encoded_df
