"""Batch plans: operators composed over a folder of input tables (``<name>.parquet``)."""
