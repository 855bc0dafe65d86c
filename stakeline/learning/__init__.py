"""Spark ML models trained on the register data."""
