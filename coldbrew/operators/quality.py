"""Data-quality operators: quarantine, defect reports, deduplication, versions.

Inputs are dirty by nature (repeated records, revised receipts, malformed
dates, doubled weather readings).  These operators make every such row
visible instead of letting it vanish or multiply silently.  All of them are
aggregates with map-side partial aggregation or equi-joins against a
pre-aggregated, deduplicated side, so hot keys never travel row by row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import (
    lenient_date,
    lenient_timestamp,
    real_total_cost,
    round_to_grid,
    strict_receipt_time,
    weather_date,
)

# Reasons a receipt does not reach the enrichment, in order of precedence.
QUARANTINE_REASONS = ["not_2022", "bad_date", "no_position", "no_weather", "not_warm"]
# Weather defects counted by the quality report, in report order.
WEATHER_PROBLEMS = [
    "null_date",
    "bad_date",
    "null_temperature",
    "nan_temperature",
    "repeated_row",
    "shared_cell_day",
]


def cell_day_weather(
    prepared_weather: DataFrame, min_temperature: float = schemas.MIN_TEMPERATURE_C
) -> DataFrame:
    """One row per weather cell-day with ``has_warm``: some reading above
    ``min_temperature`` (NaN counts as warm)."""
    return (
        prepared_weather.where(F.col("date").isNotNull())
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.max(F.coalesce(F.col("avg_tmpr_c") > F.lit(min_temperature), F.lit(False))).alias("has_warm"))
    )


def classify(
    receipts: DataFrame,
    prepared_weather: DataFrame,
    year: int = schemas.DEFAULT_YEAR,
) -> DataFrame:
    """Every receipt row with ``reason``: why the enrichment drops it, or
    NULL when it reaches the enrichment.

    Reasons in precedence: ``not_2022`` (text not in the year), ``bad_date``
    (no lenient date), ``no_position`` (lat or lng NULL), ``no_weather`` (no
    reading in the cell that day), ``not_warm`` (no reading above freezing).
    The receipts meet a deduplicated cell-day summary of the weather, so the
    left join never multiplies rows.  Columns: the 14 raw receipt columns,
    then ``reason``.  Works on a receipt stream as well.
    """
    cells = cell_day_weather(prepared_weather).select(
        F.col("date").alias("__cdate"),
        F.col("lat").alias("__clat"),
        F.col("lng").alias("__clng"),
        F.col("has_warm").alias("__has_warm"),
    )
    keyed = receipts.select(
        *schemas.RECEIPT_COLUMNS,
        lenient_date("date_time").alias("__date"),
        round_to_grid("lat").alias("__lat"),
        round_to_grid("lng").alias("__lng"),
    )
    joined = keyed.join(
        cells,
        (F.col("__date") == F.col("__cdate"))
        & (F.col("__lat") == F.col("__clat"))
        & (F.col("__lng") == F.col("__clng")),
        "left",
    )
    reason = (
        F.when(~F.coalesce(F.col("date_time").startswith(f"{year}-"), F.lit(False)), F.lit("not_2022"))
        .when(F.col("__date").isNull(), F.lit("bad_date"))
        .when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("no_position"))
        .when(F.col("__has_warm").isNull(), F.lit("no_weather"))
        .when(~F.col("__has_warm"), F.lit("not_warm"))
    )
    return joined.select(*schemas.RECEIPT_COLUMNS, reason.alias("reason"))


def quarantine(
    receipts: DataFrame,
    prepared_weather: DataFrame,
    year: int = schemas.DEFAULT_YEAR,
) -> DataFrame:
    """The receipt rows the enrichment drops, with the first reason."""
    return classify(receipts, prepared_weather, year).where(F.col("reason").isNotNull())


def weather_quality(weather: DataFrame) -> DataFrame:
    """``problem, rows``: how many weather rows carry each known defect.

    Always all six problems.  Row-level defects come from one conditional
    count; repeated rows and shared cell-days come from two group-bys whose
    partial counts are summed.
    """
    day = weather_date("wthr_date")
    flags = weather.agg(
        F.count_if(F.col("wthr_date").isNull()).alias("null_date"),
        F.count_if(F.col("wthr_date").isNotNull() & day.isNull()).alias("bad_date"),
        F.count_if(F.col("avg_tmpr_c").isNull()).alias("null_temperature"),
        F.count_if(F.isnan("avg_tmpr_c")).alias("nan_temperature"),
    )
    repeated = (
        weather.groupBy(*schemas.WEATHER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("k"))
        .agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    )
    shared = (
        weather.select(
            day.alias("date"), round_to_grid("lat").alias("lat"), round_to_grid("lng").alias("lng")
        )
        .where(F.col("date").isNotNull())
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("k"))
        .agg(F.coalesce(F.sum(F.when(F.col("k") >= 2, F.col("k"))), F.lit(0)).cast("long").alias("shared_cell_day"))
    )

    def as_rows(one_row: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("problem"), F.col(c).cast("long").alias("rows")) for c in one_row.columns]
        return one_row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")

    return as_rows(flags).unionByName(as_rows(repeated)).unionByName(as_rows(shared))


def duplicate_readings(weather: DataFrame) -> DataFrame:
    """Cell-days (any year) with two or more readings, with their spread."""
    keyed = weather.select(
        weather_date("wthr_date").alias("date"),
        round_to_grid("lat").alias("lat"),
        round_to_grid("lng").alias("lng"),
        "avg_tmpr_c",
    ).where(F.col("date").isNotNull())
    usable = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    return (
        keyed.groupBy(*schemas.CELL_DAY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("avg_tmpr_c").alias("distinct_temperatures"),
            F.min(usable).alias("min_tmpr_c"),
            F.max(usable).alias("max_tmpr_c"),
        )
        .where(F.col("readings") >= 2)
    )


def cell_day_mean(prepared_weather: DataFrame) -> DataFrame:
    """One temperature per cell-day: the mean of usable readings (not NULL,
    not NaN), with the number of readings."""
    usable = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    return (
        prepared_weather.where(F.col("date").isNotNull())
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(usable).alias("avg_tmpr_c"))
    )


def dedup_receipts(receipts: DataFrame) -> DataFrame:
    """One row per distinct receipt record (all 14 columns compared, NULLs equal).

    Copies have equal ids, so they meet when the rows are dealt by id.  Nearly
    all rows are distinct: collapsing copies before that would hold whole input
    files in memory and save little.
    """
    return receipts.repartition("id").dropDuplicates()


def _versions_by_id(receipts: DataFrame) -> DataFrame:
    """One row per ``(receipt_id, id)``: copies collapse first.

    Rows with equal ``id`` are identical copies, so a distinct over all
    columns is the same as one per ``(receipt_id, id)``; it runs as a hash
    aggregate on the row itself, where keeping an arbitrary row per pair
    would need a sort-based aggregate.  The rows are dealt by receipt number,
    so that grouping by it afterwards moves them no second time."""
    numbered = receipts.where(F.col("receipt_id").isNotNull()).select(*schemas.RECEIPT_COLUMNS)
    return numbered.repartition("receipt_id").dropDuplicates()


LATEST_VERSION_COLUMNS = ["receipt_id"] + [c for c in schemas.RECEIPT_COLUMNS if c != "receipt_id"] + ["versions"]


def latest_versions(receipts: DataFrame) -> DataFrame:
    """Per ``receipt_id`` the most recently arrived record (ties: larger id),
    with ``versions``, the number of distinct ids carrying the number.

    Two aggregates after one shuffle: copies of a record collapse on
    ``(receipt_id, id)``, then ``max_by`` picks the latest per number.
    """
    per_id = _versions_by_id(receipts)
    record = F.struct(*[F.col(c) for c in schemas.RECEIPT_COLUMNS])
    latest = per_id.groupBy("receipt_id").agg(
        F.max_by(record, F.struct("arrived_at", "id")).alias("r"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "receipt_id", *[F.col(f"r.{c}").alias(c) for c in schemas.RECEIPT_COLUMNS if c != "receipt_id"], "versions"
    )


def version_ids(receipts: DataFrame) -> DataFrame:
    """The distinct ``(receipt_id, id)`` pairs behind the version counts."""
    return receipts.where(F.col("receipt_id").isNotNull()).select("receipt_id", "id").distinct()


def merge_latest_versions(current: DataFrame, current_ids: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert newly arrived receipts into a latest-version table.

    ``current`` is a previous result of :func:`latest_versions` and
    ``current_ids`` its ``(receipt_id, id)`` pairs.  Returns the new table
    and pairs.  Merging batches in arrival order equals computing
    :func:`latest_versions` once over all rows.

    Only the receipt numbers that arrived are recomputed: their current row
    and the new records meet in a small aggregate, while every other row of
    the table passes through an anti-join unchanged.  When ``arrived`` is a
    small stored table, Spark broadcasts its numbers and moves no row of
    ``current``.
    """
    incoming = arrived.where(F.col("receipt_id").isNotNull()).select(*schemas.RECEIPT_COLUMNS)
    touched = incoming.select("receipt_id")
    known = current_ids.select("receipt_id", "id").join(touched, "receipt_id", "left_semi")
    new_pairs = version_ids(arrived).join(known, ["receipt_id", "id"], "left_anti")
    ids = current_ids.select("receipt_id", "id").unionByName(new_pairs)
    candidates = (
        current.join(touched, "receipt_id", "left_semi").select(*schemas.RECEIPT_COLUMNS).unionByName(incoming)
    )
    record = F.struct(*[F.col(c) for c in schemas.RECEIPT_COLUMNS])
    latest = candidates.groupBy("receipt_id").agg(F.max_by(record, F.struct("arrived_at", "id")).alias("r"))
    counts = ids.join(touched, "receipt_id", "left_semi").groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    changed = latest.join(counts, "receipt_id").select(
        "receipt_id", *[F.col(f"r.{c}").alias(c) for c in schemas.RECEIPT_COLUMNS if c != "receipt_id"], "versions"
    )
    unchanged = current.join(touched, "receipt_id", "left_anti").select(*LATEST_VERSION_COLUMNS)
    return unchanged.unionByName(changed), ids


def version_conflicts(receipts: DataFrame) -> DataFrame:
    """Receipt numbers carried by two or more distinct records."""
    per_id = (
        receipts.where(F.col("receipt_id").isNotNull())
        .groupBy("receipt_id", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
            F.min("total_cost").alias("cmin"),
            F.max("total_cost").alias("cmax"),
            F.max(F.col("total_cost").isNull().cast("int")).alias("cnull"),
            F.max(F.col("total_cost").isNotNull().cast("int")).alias("cvalue"),
        )
    )
    grouped = per_id.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").cast("long").alias("rows"),
        F.min("first").alias("first_arrived_at"),
        F.max("last").alias("last_arrived_at"),
        F.min("cmin").alias("cmin"),
        F.max("cmax").alias("cmax"),
        F.max("cnull").alias("cnull"),
        F.max("cvalue").alias("cvalue"),
    )
    changed = (F.col("cmin") != F.col("cmax")) | ((F.col("cnull") == 1) & (F.col("cvalue") == 1))
    return grouped.where(F.col("versions") >= 2).select(
        "receipt_id",
        "versions",
        "rows",
        "first_arrived_at",
        "last_arrived_at",
        F.coalesce(changed, F.lit(False)).alias("cost_changed"),
    )


def discount_anomalies(receipts: DataFrame) -> DataFrame:
    """Receipts whose discount is not a fraction in [0, 1] (NaN included)."""
    d = F.col("discount")
    return receipts.where(d.isNotNull() & ((d < 0) | (d > 1) | F.isnan(d))).select(
        "id", "receipt_id", "restaurant_franchise_id", "total_cost", "discount",
        real_total_cost().alias("real_total_cost"),
    )


def lenient_rollovers(receipts: DataFrame) -> DataFrame:
    """Receipts whose date exists only under the lenient reading."""
    dated = receipts.select("id", "date_time", lenient_date("date_time").alias("lenient_date"))
    return dated.where(F.col("lenient_date").isNotNull() & ~strict_receipt_time("date_time"))


def location_drift(receipts: DataFrame) -> DataFrame:
    """Restaurants whose receipts fall into two or more grid cells."""
    cells = (
        receipts.where(
            F.col("restaurant_franchise_id").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        )
        .groupBy("restaurant_franchise_id", round_to_grid("lat").alias("clat"), round_to_grid("lng").alias("clng"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        cells.groupBy("restaurant_franchise_id")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("n").cast("long").alias("rows"),
            F.max("n").alias("top"),
        )
        .where(F.col("cells") >= 2)
        .select("restaurant_franchise_id", "cells", "rows", (F.col("top") / F.col("rows")).alias("main_share"))
    )


_MICROS_PER_HOUR = 3_600_000_000


def late_arrivals(receipts: DataFrame) -> DataFrame:
    """Per arrival day: rows, timed rows, rows over a day late or early, and
    the largest delay in hours."""
    delay = F.timestamp_diff("MICROSECOND", F.col("business_time"), F.col("arrived_at"))
    timed = receipts.select(
        F.to_date("arrived_at").alias("arrival_date"),
        lenient_timestamp("date_time").alias("business_time"),
        "arrived_at",
    ).select("arrival_date", "business_time", delay.alias("delay"))
    return timed.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("business_time").alias("timed_rows"),
        F.count_if(F.col("delay") > 24 * _MICROS_PER_HOUR).alias("late_rows"),
        F.count_if(F.col("delay") < 0).alias("early_rows"),
        (F.max("delay") / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def late_receipts(receipts: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Rows that arrive more than ``max_delay_hours`` after their business
    time; stateless, so it runs on a stream as well as a table."""
    with_time = receipts.select(
        "id", "restaurant_franchise_id", lenient_timestamp("date_time").alias("business_time"), "arrived_at"
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("business_time"), F.col("arrived_at"))
    return with_time.where(delay > F.lit(int(max_delay_hours * _MICROS_PER_HOUR))).withColumn(
        "delay_hours", delay / F.lit(float(_MICROS_PER_HOUR))
    )


def weather_coverage(prepared_receipts: DataFrame, prepared_weather: DataFrame) -> DataFrame:
    """Per restaurant: receipts and days, and how many find a weather reading."""
    cells = prepared_weather.where(F.col("date").isNotNull()).select(*schemas.CELL_DAY_KEYS).distinct()
    cells = cells.withColumn("__hit", F.lit(1))
    rows = prepared_receipts.where(
        F.col("restaurant_franchise_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lng").isNotNull()
    ).select("restaurant_franchise_id", *schemas.CELL_DAY_KEYS)
    matched = rows.join(cells, schemas.CELL_DAY_KEYS, "left")
    per_day = matched.groupBy("restaurant_franchise_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count("__hit").alias("hits")
    )
    return per_day.groupBy("restaurant_franchise_id").agg(
        F.sum("n").cast("long").alias("receipts"),
        F.sum("hits").cast("long").alias("matched_receipts"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("hits") > 0).alias("matched_days"),
    )


def restaurant_code() -> Column:
    """The restaurant's code in one spelling: without surrounding spaces, A to Z in capitals."""
    return F.translate(F.trim("restaurant_franchise_id"), string.ascii_lowercase, string.ascii_uppercase)


def restaurant_directory(receipts: DataFrame) -> DataFrame:
    """One master record per restaurant from receipt records without repeats.

    Restaurant codes are compared without surrounding spaces and regardless of
    the case of A to Z.  Every name is the most frequent one, the position the
    most frequent pair; the smallest wins a tie.  One aggregate counts the
    values, so a busy restaurant moves a few counts and not its receipts.
    """
    known = F.col("lat").isNotNull() & F.col("lng").isNotNull() & ~F.isnan("lat") & ~F.isnan("lng")
    names = ["franchise_id", "franchise_name", "country", "city"]
    return (
        receipts.withColumn("restaurant_code", restaurant_code())
        .where("restaurant_code <> ''")
        .groupBy("restaurant_code")
        .agg(
            *[F.mode(F.nullif(F.trim(name), F.lit("")), True).alias(name) for name in names],
            F.mode(F.when(known, F.struct("lat", "lng")), True).alias("position"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("restaurant_franchise_id").alias("spellings"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select("restaurant_code", *names, "position.lat", "position.lng", "records", "spellings", "first_arrived_at", "last_arrived_at")
    )


def reconciliation(receipts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Rows and amounts per franchise and arrival month, from the raw receipts to
    the ``enriched`` rows: received, dropped, added by further weather readings,
    enriched, and enriched with each receipt record counted once.

    Repeats of a record are equal, so they are enriched alike: comparing how
    often an id was received and enriched tells all five apart.
    """
    month = F.trunc("arrived_at", "month").alias("arrival_month")
    received = receipts.groupBy("id", "franchise_id", month, "total_cost").agg(F.count(F.lit(1)).alias("received"))
    reached = enriched.groupBy("id").agg(F.count(F.lit(1)).alias("enriched"))
    n = F.coalesce("enriched", F.lit(0))
    rows = {
        "received": F.col("received"),
        "dropped": F.when(n == 0, F.col("received")).otherwise(0),
        "extra": F.when(n > 0, n - F.col("received")).otherwise(0),
        "enriched": n,
        "once": F.when(n > 0, 1).otherwise(0),
    }
    sums = []
    for name, count in rows.items():
        cost = F.when(count != 0, count * F.col("total_cost"))
        sums += [F.sum(count).cast("long").alias(f"{name}_rows"), F.coalesce(F.sum(cost), F.lit(0.0)).alias(f"{name}_cost")]
    return received.join(reached, "id", "left").groupBy("franchise_id", "arrival_month").agg(*sums)
