"""Distributed model training and scoring. Spark partitions the data, and each task computes with NumPy."""
