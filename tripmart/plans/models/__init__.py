"""Scoring and forecasting models."""
