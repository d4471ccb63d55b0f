"""Gradient-boosted regression on ``pyspark.ml``: presets, training, early stopping and validation."""
