"""Reading, validating and decoding inputs; Parquet sinks and merges."""
