"""Models that are fitted by Spark jobs, score DataFrames, and can be saved and loaded."""
