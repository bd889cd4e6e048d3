"""The modelling dataset: one row per asset and month, with 17 features and next month's return."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.analytics.macro import lagged_predictors
from marketloom.analytics.market import (
    closing_prices,
    filter_listed_assets,
    market_predictors,
)
from marketloom.models.design import FEATURES, TARGET
from marketloom.operators.constraints import report_absent
from marketloom.plans.stars import read_macro_history, read_market_history
from marketloom.plans.warehouse import Warehouse
from marketloom.sources.feeds import FRED, YAHOO
from marketloom.sources.inputs import read_input
from marketloom.universe import MODEL_SERIES, VOLATILITY_INDEX


class MissingInputError(LookupError):
    """The study cannot run because the volatility index or a model series has no data."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"the study has no data for {', '.join(names)}")


@dataclass(frozen=True)
class StudyData:
    """Study inputs: daily prices, current macro values, assets and the full macro load history."""

    prices: DataFrame
    values: DataFrame
    assets: DataFrame
    observations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StudyData:
        """Read the curated star schemas if `data_dir` is a warehouse, otherwise the raw inputs."""
        warehouse = Warehouse(spark, data_dir)
        if warehouse.has("curated.fact_market"):
            prices = read_market_history(warehouse).filter("adjusted_close IS NOT NULL")
            macro_values = read_macro_history(warehouse).filter("value IS NOT NULL")
            return cls(
                prices.selectExpr(
                    "symbol", "full_date AS price_date", "adjusted_close AS price"
                ),
                macro_values.withColumnRenamed("full_date", FRED.date),
                warehouse.read("curated.dim_asset"),
                warehouse.read(f"raw.{FRED.raw_table}"),
            )
        observations = read_input(spark, data_dir, FRED.raw_table)
        return cls(
            closing_prices(read_input(spark, data_dir, YAHOO.raw_table)),
            FRED.current_measures(observations),
            read_input(spark, data_dir, YAHOO.listing_table),
            observations,
        )

    def for_symbols(self, symbols: Sequence[str]) -> StudyData:
        """Return a copy with prices filtered to the given symbols and the volatility index."""
        symbol_filter = F.col("symbol").isin([*symbols, VOLATILITY_INDEX])
        return replace(self, prices=self.prices.filter(symbol_filter))

    def report_absent(self) -> list[str]:
        """Warn if the volatility index or a model series is missing, and return the missing names.

        If any is missing, no row has a complete set of features.
        """
        missing_symbols = report_absent(self.prices, "symbol", [VOLATILITY_INDEX])
        return missing_symbols + report_absent(self.values, "series_id", MODEL_SERIES)

    def feature_rows(self, macro_df: DataFrame | None = None) -> DataFrame:
        """Return the months with complete features, including the target where it is known.

        The target is computed before incomplete months are dropped, because such a month's return
        is still the previous month's target. Neither side of the join has gaps, so the next row is
        the next month. `macro_df` has one row per month and defaults to the lagged predictors.
        """
        if macro_df is None:
            macro_df = lagged_predictors(self.values)
        next_return = F.lead("asset_return").over(
            Window.partitionBy("symbol").orderBy("month_end")
        )
        return (
            filter_listed_assets(market_predictors(self.prices), self.assets)
            .join(F.broadcast(macro_df), "month_end")
            .withColumn(TARGET, next_return)
            .selectExpr("symbol", "month_end", *FEATURES, TARGET)
            .dropna(subset=list(FEATURES))
        )

    def dataset(self, macro_df: DataFrame | None = None) -> DataFrame:
        """Return the months with all features and a target. All feature sets share these rows."""
        return self.feature_rows(macro_df).filter(F.isnotnull(TARGET))
