"""barlytics: market price series on Spark.

Ingest vendor price responses and exchange trade prints, build
open/high/low/close/volume bars, add calendar columns, profile, compute
running means and returns, and publish the results as Parquet, in batch or
as Structured Streaming jobs. See the README for the layout.
"""
