"""Test input validation and reporting for jobs that train on historical data or a subset of rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallycast.operators import splits
from tallycast.sources.tables import read_table

RFM_COLUMNS = ["recency", "frequency", "monetary"]


def test_train_test_split_rejects_null_ids(spark):
    df = spark.range(8).select(F.nullif(F.col("id") % 4, F.lit(0)).alias("id"))
    with pytest.raises(ValueError, match="2 rows have a null 'id'"):
        splits.train_test_split(df, "id")
