"""SparkSession setup for running jobs from the command line or a script."""

from pyspark.sql import SparkSession

# The jobs build many small plans. Capturing the Python call site of every expression and isolating
# class loading per session would take longer than running some of those plans.
FAST_PLANNING_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.artifact.isolation.enabled": False,
}


def get_session(master: str | None = None, config: dict | None = None) -> SparkSession:
    """Return the active SparkSession or create one. The library requires no specific configuration.

    Omit ``master`` under ``spark-submit`` so that the submitted configuration applies.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("tallycast").config(
        map=FAST_PLANNING_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
