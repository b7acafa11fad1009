"""Recovering receipts that the enrichment sets aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import lenient_timestamp_as, round_to_grid
from coldbrew.operators.enrich import with_cost_and_size

#: Formats in which business times arrive, in the order in which they are tried.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")
RECOVERED_COLUMNS = ["id", "reason", "date", "lat", "lng", "weather_date", "avg_tmpr_c", "real_total_cost", "order_size"]


def usual_positions(receipts: DataFrame) -> DataFrame:
    """``(restaurant_franchise_id, usual)``: the cell in which most of the
    restaurant's receipts lie; the smallest latitude, then longitude wins a tie."""
    cells = receipts.select("restaurant_franchise_id", round_to_grid("lat").alias("lat"), round_to_grid("lng").alias("lng"))
    counts = cells.dropna().groupBy("restaurant_franchise_id", "lat", "lng").agg(F.count("*").alias("n"))
    return counts.groupBy("restaurant_franchise_id").agg(F.min(F.struct(-F.col("n"), "lat", "lng")).alias("usual"))


def latest_readings(places: DataFrame, cell_means: DataFrame) -> DataFrame:
    """``(date, lat, lng, reading)``: for each place and day the cell's reading
    of that day or of the last one before it.

    Days with readings and days asked for are ordered together, so a window
    holds the days of one cell and never its receipts.
    """
    asked = places.select(*schemas.CELL_DAY_KEYS).dropna().distinct()
    known = cell_means.where("avg_tmpr_c is not null")
    reading = F.struct(F.col("date").alias("weather_date"), "avg_tmpr_c")
    days = known.select(*schemas.CELL_DAY_KEYS, reading.alias("reading"), F.lit(False).alias("asked")).unionByName(
        asked.select("*", F.lit(True).alias("asked")), allowMissingColumns=True
    )
    until = Window.partitionBy("lat", "lng").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    latest = days.withColumn("reading", F.last("reading", ignorenulls=True).over(until))
    return latest.where("asked and reading is not null").drop("asked")


def repair(
    quarantined: DataFrame,
    receipts: DataFrame,
    cell_means: DataFrame,
    formats: tuple[str, ...] = DATE_FORMATS,
    year: int = schemas.DEFAULT_YEAR,
) -> DataFrame:
    """The ``quarantined`` rows with what can be filled in, and ``recovered``:
    whether the row now has a date of the year, a place and a temperature above
    freezing.

    The date is read by the first of ``formats`` that fits, a missing position
    is the restaurant's usual one, and a missing reading the cell's last
    earlier one.  Rows set aside for cold weather have nothing to repair.
    """
    lat, lng = round_to_grid("lat"), round_to_grid("lng")
    missing = lat.isNull() | lng.isNull()

    def place(own: Column, name: str) -> Column:
        return F.when(missing, F.col(f"usual.{name}")).otherwise(own).alias(name)

    dates = [F.to_date(lenient_timestamp_as("date_time", pattern)) for pattern in formats]
    kept = [name for name in quarantined.columns if name not in ("lat", "lng")]
    placed = quarantined.join(usual_positions(receipts), "restaurant_franchise_id", "left").select(
        *kept, F.struct("lat", "lng").alias("received"), place(lat, "lat"), place(lng, "lng"), F.coalesce(*dates).alias("date")
    )
    found = placed.join(latest_readings(placed, cell_means), schemas.CELL_DAY_KEYS, "left").select("*", "reading.*").drop("reading")
    usable = (F.col("reason") != "not_warm") & (F.year("date") == year) & (F.round("avg_tmpr_c", 6) > 0)
    return with_cost_and_size(found).withColumn("recovered", F.coalesce(usable, F.lit(False)))
