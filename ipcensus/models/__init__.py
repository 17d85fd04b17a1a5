"""Models trained on the logs, by aggregation or with Spark ML, and applied as DataFrames."""
