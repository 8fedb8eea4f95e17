"""Streaming spam classification of incoming messages."""

from pyspark.sql import DataFrame

from tallycast.models.bayes import NaiveBayes
from tallycast.sources.folders import Folder
from tallycast.sources.stored import BatchTable
from tallycast.sources.tables import MESSAGES_SCHEMA
from tallycast.streaming.job import StreamJob, read_parquet_stream

PREDICTION_SCHEMA = "message_id bigint, n_known bigint, ham_score double, spam_score double, predicted_label string"


class SpamScoring(StreamJob):
    """Classifies each message with the folder's saved ``model`` and appends the prediction to ``verdicts``."""

    def __init__(self, folder: Folder):
        super().__init__(
            BatchTable(folder.spark, folder.path_of("verdicts"), PREDICTION_SCHEMA)
        )
        self.model = NaiveBayes.load(folder / "model")

    def source(self, input_dir: str, **options) -> DataFrame:
        return read_parquet_stream(
            self.table.spark, input_dir, MESSAGES_SCHEMA, **options
        ).drop("spam_label")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            self.model.classify(batch_df, ["message_id"], "message"), batch_id
        )
