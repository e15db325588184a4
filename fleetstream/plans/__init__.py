"""Runnable jobs: each function takes a session and the folder holding the
feed and lookup tables (``<name>.parquet``) and returns the job's result."""
