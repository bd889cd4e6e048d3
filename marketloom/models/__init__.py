"""Forecasting study comparing a neural network with ridge regression on next-month returns."""
