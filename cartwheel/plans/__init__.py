"""Runnable jobs and queries: each function takes a SparkSession and the folder of stored tables."""
