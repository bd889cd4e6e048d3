"""Forecast metrics, model comparisons and chart tables for completed studies."""
