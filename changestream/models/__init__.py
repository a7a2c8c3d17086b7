"""Models fitted on Spark: bot detection, behaviour clustering, forecasts and burst scores."""
