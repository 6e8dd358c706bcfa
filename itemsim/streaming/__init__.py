"""Structured Streaming jobs over directories of incoming Parquet files.

Each job stores its checkpoint and tables under one output directory and resumes from there. No job uses a
watermark: late and duplicate rows are handled correctly regardless of their delay.
"""
