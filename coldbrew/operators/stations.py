"""Joining receipts to the nearest weather station on the globe.

The globe is cut into bands of latitude, and each band into cells that are at
least as wide as the search distance; so there are fewer of them towards the
poles, and the last one touches the first at the 180th meridian.  Every reading
is entered in its own cell and all that touch it, so that a place finds all
readings in reach by the one cell it lies in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import weather_date, with_lenient_time, year_prefix_filter
from coldbrew.operators.enrich import warm_days, with_cost_and_size
from coldbrew.operators.stats import daily_order_stats

EARTH_RADIUS_M = 6_371_000.0
MAX_DISTANCE_M = 5_000
STATION_COLUMNS = ["station_lat", "station_lng", "distance_m", "avg_tmpr_c"]


def distance_m(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance in whole metres (haversine formula)."""
    half_lat, half_lng = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(half_lng) ** 2
    return F.round(F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)).cast("long")


def _on_globe(lat: str, lng: str) -> Column:
    """False for NULL and NaN too."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False))


class Cells:
    """Cells for searches of up to ``reach_m`` metres."""

    def __init__(self, reach_m: float) -> None:
        # A metre more than asked for covers the rounding of distances.
        self.reach = math.degrees((reach_m + 1) / EARTH_RADIUS_M)

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.reach)

    def cell(self, band: Column, lng: Column) -> Column:
        return F.pmod(F.floor((lng + 180) / 360 * self.count(band)), self.count(band))

    def count(self, band: Column) -> Column:
        """Cells in a band: none narrower than the reach is where the band is
        nearest to a pole, and one cell around the pole or if all would touch."""
        edge = F.greatest(F.abs(band * self.reach - 90), F.abs((band + 1) * self.reach - 90))
        width = F.degrees(F.asin(math.sin(math.radians(self.reach)) / F.cos(F.radians(edge))))
        cells = F.floor(360 / width)
        return F.when((edge + self.reach < 90) & (cells > 3), cells).otherwise(1)

    def around(self, lat: str, lng: str) -> Column:
        """``(band, cell)`` of all cells that a place lies in or that touch its own."""

        def of_band(band: Column) -> Column:
            n, own = self.count(band), self.cell(band, F.col(lng))
            cells = F.array_distinct(F.array(F.pmod(own - 1, n), own, F.pmod(own + 1, n)))
            return F.transform(cells, lambda cell: F.struct(band.alias("band"), cell.alias("cell")))

        own = self.band(F.col(lat))
        return F.concat(*(of_band(own + step) for step in (-1, 0, 1)))


def nearest_readings(places: DataFrame, readings: DataFrame, max_distance_m: float = MAX_DISTANCE_M) -> DataFrame:
    """The nearest reading of the day for each ``(date, lat, lng)`` of ``places``
    that has one within ``max_distance_m``.

    ``readings`` has ``date, lat, lng, avg_tmpr_c``.  Equally near readings are
    taken by the smallest station latitude, then longitude, then temperature.

    Each reading is entered in up to nine cells, which Spark's size estimates
    leave out; the hint keeps it from broadcasting them all.
    """
    cells = Cells(max_distance_m)
    entered = (
        readings.where(_on_globe("lat", "lng"))
        .select("date", F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"), "avg_tmpr_c")
        .distinct()
        .select("*", F.inline(cells.around("station_lat", "station_lng")))
    )
    band = cells.band(F.col("lat"))
    near = (
        places.where(_on_globe("lat", "lng"))
        .select("date", "lat", "lng", band.alias("band"), cells.cell(band, F.col("lng")).alias("cell"))
        .distinct()
        .join(entered.hint("merge"), ["date", "band", "cell"])
        .withColumn("distance_m", distance_m(*(F.col(c) for c in ("lat", "lng", "station_lat", "station_lng"))))
        .where(F.col("distance_m") <= max_distance_m)
    )
    order = ["distance_m", "station_lat", "station_lng", "avg_tmpr_c"]
    best = near.groupBy("date", "lat", "lng").agg(F.min(F.struct(*order)).alias("best"))
    return best.select("date", "lat", "lng", *(F.col(f"best.{name}").alias(name) for name in STATION_COLUMNS))


def enrich_from_nearest(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = schemas.DEFAULT_YEAR,
    max_distance_m: float = MAX_DISTANCE_M,
) -> DataFrame:
    """Receipts of the year with the nearest station's reading of their day,
    above freezing, with net cost, size class and restaurant-day statistics.

    Each receipt row gives at most one row.  The search runs once per place and
    day, not per receipt, so a busy restaurant costs no more than a quiet one.
    """
    dated = with_lenient_time(receipts.where(F.col("date_time").startswith(f"{year}-")), "date_time", date="date")
    readings = weather.where(year_prefix_filter("wthr_date", year)).select(
        weather_date("wthr_date").alias("date"), "lat", "lng", "avg_tmpr_c"
    )
    usable = readings.where(F.col("date").isNotNull() & F.col("avg_tmpr_c").isNotNull() & ~F.isnan("avg_tmpr_c"))
    found = dated.join(nearest_readings(dated, usable, max_distance_m), schemas.CELL_DAY_KEYS)
    warm = with_cost_and_size(warm_days(found))
    columns = [*schemas.RECEIPT_COLUMNS, "date", *STATION_COLUMNS, "real_total_cost", "order_size"]
    joined = warm.select(*columns).join(daily_order_stats(warm), schemas.DAY_KEYS, "left")
    return joined.select(*columns, *schemas.SIZE_CLASSES, "most_popular_order_type")
