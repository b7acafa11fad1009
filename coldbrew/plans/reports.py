"""Business reports over the enriched receipts and the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldbrew import schemas
from coldbrew.functions import round_to_grid, weather_date, with_lenient_time
from coldbrew.operators import prepare, quality, reports
from coldbrew.plans.enrichment import warm_enriched_receipts
from coldbrew.sources import read_receipts, read_weather


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.with_promo(warm_enriched_receipts(spark, tables_dir))


def _prepared(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR):
    return (
        prepare.prepare_receipts(read_receipts(spark, tables_dir), year),
        prepare.prepare_weather(read_weather(spark, tables_dir), year),
    )


def restaurant_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net revenue per restaurant and warm day, with the temperature."""
    return reports.daily_revenue(warm_enriched_receipts(spark, tables_dir))


def franchise_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants, receipts and net revenue per franchise and month."""
    return reports.franchise_monthly(warm_enriched_receipts(spark, tables_dir))


def temperature_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue and order mix per 5-degree temperature band."""
    return reports.temperature_bands(warm_enriched_receipts(spark, tables_dir))


def promo_restaurant_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant-days qualifying for the cold-drinks promotion."""
    return reports.promo_days(_flagged(spark, tables_dir))


def restaurant_warm_day_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each restaurant's receipts on promotion days."""
    return reports.warm_day_share(_flagged(spark, tables_dir))


def top_restaurants_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five restaurants with the highest net revenue per country."""
    return reports.top_restaurants(warm_enriched_receipts(spark, tables_dir), 5)


def order_size_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and net revenue per country, city and size class."""
    return reports.size_mix_by_city(warm_enriched_receipts(spark, tables_dir))


def cell_day_receipt_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, readings and join pairs per grid cell and day."""
    return reports.cell_day_load(*_prepared(spark, tables_dir))


def promo_uplift_by_franchise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average net cost on promotion days against other days, per franchise."""
    return reports.promo_uplift(_flagged(spark, tables_dir))


def weather_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures for receipt cell-days without a reading, from the cell's
    latest earlier usable day."""
    return reports.gap_fill(*_prepared(spark, tables_dir))


def warm_spell_runs(spark: SparkSession, tables_dir: str, year: int = schemas.DEFAULT_YEAR) -> DataFrame:
    """Runs of consecutive days above the promotion threshold per grid cell."""
    return reports.warm_spells(prepare.prepare_weather(read_weather(spark, tables_dir), year))


def approx_net_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net cost per franchise."""
    return reports.net_cost_quantiles(warm_enriched_receipts(spark, tables_dir))


def approx_distinct_receipts_per_restaurant_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct receipts per restaurant and month."""
    return reports.approx_receipts_per_month(warm_enriched_receipts(spark, tables_dir))


def temperature_demand_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per franchise, how daily orders of a restaurant change with temperature."""
    return reports.demand_regression(warm_enriched_receipts(spark, tables_dir))


def _daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of each restaurant and day, from all distinct receipts of all years."""
    receipts = with_lenient_time(quality.dedup_receipts(read_receipts(spark, tables_dir)), "date_time", date="date")
    weather = read_weather(spark, tables_dir).withColumn("date", weather_date("wthr_date"))
    return reports.daily_orders(
        *(table.withColumn("lat", round_to_grid("lat")).withColumn("lng", round_to_grid("lng")) for table in (receipts, weather))
    )


def daily_orders_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-week daily orders per restaurant from its history and the weather."""
    return reports.orders_forecast(_daily_orders(spark, tables_dir))


def daily_orders_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the next-week forecast per restaurant, against a
    constant-mean baseline."""
    return reports.forecast_backtest(_daily_orders(spark, tables_dir))
