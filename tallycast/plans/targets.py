"""An overview of the label columns of all tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import profiling
from tallycast.sources.tables import read_table

LABEL_COLUMNS = {
    "employees": "attrition",
    "students": "passed",
    "quotations": "order_success",
    "flowers": "species",
    "phones": "tier",
    "messages": "spam_label",
    "houses": "price",
}


def target_task_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts for each label column and the ML task type inferred from its cardinality."""
    class_count_dfs = [
        profiling.class_counts(
            read_table(spark, data_dir, table), column, f"{table}.{column}"
        )
        for table, column in LABEL_COLUMNS.items()
    ]
    return profiling.with_task_type(reduce(DataFrame.unionByName, class_count_dfs))
