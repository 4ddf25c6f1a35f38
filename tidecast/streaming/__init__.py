"""Structured Streaming jobs.

Each ``start_*`` function starts queries on any streaming DataFrame. The corresponding ``stream_*`` function
processes all available data in a table and returns the result. When rerun with the same ``output``, it
reads only the files added since the previous run.
"""
