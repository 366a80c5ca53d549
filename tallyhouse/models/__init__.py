"""Prediction and scoring models trained on the store's historical data.

Models that take a `target` publish their `predictions` there, along with a `quality` table that
compares them against simple baselines on held-out data.
"""
