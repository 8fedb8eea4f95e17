"""A bag-of-words spam filter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.bayes import NaiveBayes
from tallycast.operators import metrics, terms
from tallycast.operators.splits import Holdout
from tallycast.sources.delimited import read_tsv
from tallycast.sources.folders import Folder
from tallycast.sources.tables import MESSAGES_SCHEMA, read_table
from tallycast.workspace import materialize, spread

# Class labels in index order: ham is 0 and spam is 1.
CLASSES = ("ham", "spam")
TEST_FRACTION = 0.3


def filter_labelled_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("spam_label").isin(*CLASSES))


def train_spam_filter(messages: DataFrame) -> tuple[NaiveBayes, Column]:
    """Train on 70% of the labelled messages and return the model and the test-set predicate.

    The vocabulary is built from all labelled messages, so test-set terms affect the smoothing.
    """
    is_test = Holdout.of(
        filter_labelled_messages(messages), "message_id", TEST_FRACTION
    ).is_test
    model = NaiveBayes.fit(
        spread(filter_labelled_messages(messages)),
        "message",
        "spam_label",
        CLASSES,
        ~is_test,
    )
    return model, is_test


def run_spam_filter(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    schema: str = MESSAGES_SCHEMA,
    quoted: bool = True,
) -> DataFrame:
    """Train a spam filter on headerless TSV files and return its test-set classification report.

    ``schema`` defines the input columns; without a ``message_id``, rows are numbered in file order.
    Set ``quoted=False`` for raw files with one message per line and literal quote characters.
    Writes ``model`` (including the vocabulary), ``confusion_matrix`` and ``report``.
    """
    folder = Folder.at(spark, output_dir)
    messages = materialize(
        filter_labelled_messages(
            read_tsv(spark, input_path, schema, quoted, row_id="message_id")
        )
    )
    model, is_test = train_spam_filter(messages)
    model.save(folder / "model")

    confusion_df = _compute_confusion_matrix(model, messages.filter(is_test))
    folder.write_csv("confusion_matrix", confusion_df)

    report_groups = F.array(
        "actual", F.lit(metrics.MACRO_AVERAGE), F.lit(metrics.WEIGHTED_AVERAGE)
    )
    prediction_counts_df = (
        confusion_df.withColumn("class_name", F.explode(report_groups))
        .groupBy("class_name")
        .pivot("predicted", list(CLASSES))
        .sum("n_rows")
    )
    report_df = metrics.classification_report(confusion_df).join(
        prediction_counts_df, "class_name"
    )
    count_cols = [F.col(name).alias(f"as_{name}") for name in CLASSES]
    report_df = report_df.select(
        "class_name", "support", *count_cols, *metrics.CLASS_SCORES, "accuracy"
    )
    return folder.write_table("report", report_df)


def _compute_confusion_matrix(model: NaiveBayes, test_df: DataFrame) -> DataFrame:
    predictions_df = model.classify(test_df, ["message_id", "spam_label"], "message")
    predictions_df = predictions_df.withColumnsRenamed(
        {"spam_label": "actual", "predicted_label": "predicted"}
    )
    return metrics.confusion_matrix(predictions_df, CLASSES)


def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted vocabulary of the labelled messages, with term and document frequencies."""
    messages = spread(filter_labelled_messages(read_table(spark, data_dir, "messages")))
    return terms.build_vocabulary(messages, "message").withColumnRenamed(
        "n_documents", "n_messages"
    )


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse counts of the vocabulary terms in each message."""
    messages = spread(read_table(spark, data_dir, "messages"))
    return terms.term_counts(
        messages, "message_id", "message", message_vocabulary(spark, data_dir)
    )


def spam_term_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the filter, save it as ``model``, and return its class priors and term probabilities."""
    model_folder = Folder.at(spark, output_dir) / "model"
    model, _ = train_spam_filter(read_table(spark, data_dir, "messages"))
    model.save(model_folder)
    return NaiveBayes.load(model_folder).as_table()


def spam_classify_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled message as ham or spam."""
    messages = read_table(spark, data_dir, "messages")
    model, _ = train_spam_filter(messages)
    return model.classify(
        messages.filter(F.col("spam_label").isNull()), ["message_id"], "message"
    )


def spam_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spam filter's confusion matrix on the test set."""
    messages = read_table(spark, data_dir, "messages")
    model, is_test = train_spam_filter(messages)
    return _compute_confusion_matrix(
        model, filter_labelled_messages(messages).filter(is_test)
    )
