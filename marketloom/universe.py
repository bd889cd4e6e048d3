"""The instruments and series that have a fixed role in the study."""

import datetime

BENCHMARK = "SPY"
VOLATILITY_INDEX = "^VIX"

# Prices before this date are not loaded. The cutoff does not apply to macro series.
FIRST_PRICE_DATE = datetime.date(2000, 1, 1)

TRADING_DAYS_PER_MONTH = 21

# The macro predictors, in feature order.
MODEL_SERIES = ("FEDFUNDS", "CPIAUCSL", "UNRATE", "GS10", "INDPRO", "PAYEMS", "M2SL")

# Series quoted in percent, whose changes are simple differences. Other series use log growth.
RATE_SERIES = ("FEDFUNDS", "UNRATE", "GS10")

# Seed rows for the asset list: symbol, name and type.
STARTER_ASSETS = (
    ("SPY", "SPDR S&P 500 ETF Trust", "ETF"),
    ("QQQ", "Invesco QQQ Trust", "ETF"),
    ("^VIX", "CBOE Volatility Index", "Index"),
)

# Seed rows for the series list: id, name, category and frequency.
STARTER_SERIES = (
    ("FEDFUNDS", "Effective Federal Funds Rate", "Monetary Policy", "Monthly"),
    ("CPIAUCSL", "Consumer Price Index", "Inflation", "Monthly"),
    ("UNRATE", "Unemployment Rate", "Labour Market", "Monthly"),
    ("GS10", "10-Year Treasury Rate", "Interest Rates", "Monthly"),
    ("INDPRO", "Industrial Production Index", "Real Economy", "Monthly"),
    ("PAYEMS", "Total Nonfarm Payrolls", "Labour Market", "Monthly"),
    ("M2SL", "M2 Money Stock", "Money Supply", "Monthly"),
)
