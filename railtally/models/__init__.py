"""Forecasting and clustering models built on Spark MLlib."""
