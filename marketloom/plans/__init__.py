"""Warehouse load plans that turn landed responses into raw, staging and curated tables."""
