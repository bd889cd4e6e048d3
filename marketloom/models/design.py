"""The study's features, feature sets and model names."""

from marketloom.functions.text import slug
from marketloom.universe import MODEL_SERIES

MARKET_FEATURES = ("asset_return", "asset_volatility", "vix")
LEVEL_FEATURES = tuple(f"lag_level_{slug(name)}" for name in MODEL_SERIES)
CHANGE_FEATURES = tuple(f"lag_change_{slug(name)}" for name in MODEL_SERIES)
FEATURES = (*MARKET_FEATURES, *LEVEL_FEATURES, *CHANGE_FEATURES)
TARGET = "target_next_month_return"

# Feature sets to compare, in report order.
SPECIFICATIONS = {
    "Levels": (*MARKET_FEATURES, *LEVEL_FEATURES),
    "Changes/Growth": (*MARKET_FEATURES, *CHANGE_FEATURES),
    "Combined": FEATURES,
}

# Models in report order, mapped to the short names used in column names.
RIDGE = "Ridge regression"
NETWORK = "Neural network"
MODELS = {RIDGE: "ridge", NETWORK: "neural"}


def feature_indices(specification: str) -> list[int]:
    """Return the indices of a specification's features in `FEATURES`."""
    return [FEATURES.index(name) for name in SPECIFICATIONS[specification]]


def prediction_column(specification: str, model: str) -> str:
    """Return the prediction column name, such as `changes_growth_ridge_prediction`."""
    return f"{slug(specification)}_{MODELS[model]}_prediction"
