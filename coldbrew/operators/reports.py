"""Business reports over the enriched warm-day receipts and the weather.

All reports are aggregates over the enriched rows (partial aggregation before
every shuffle) or windows over already aggregated, bounded groups (a cell's
days, a country's restaurants, a franchise's observations), so no hot key
ever puts its raw rows into one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldbrew import schemas
from coldbrew.functions import promo_flag


def daily_revenue(warm: DataFrame) -> DataFrame:
    """Per restaurant and day: rows, gross and net revenue, warmest reading."""
    return warm.groupBy(*schemas.DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_cost").alias("gross_revenue"),
        F.sum("real_total_cost").alias("net_revenue"),
        F.max("avg_tmpr_c").alias("max_tmpr_c"),
    )


def franchise_monthly(warm: DataFrame) -> DataFrame:
    """Per franchise and month: restaurants, receipts, rows and net revenue."""
    return warm.groupBy("franchise_id", F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("restaurant_franchise_id").alias("restaurants"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("real_total_cost").alias("net_revenue"),
    )


def temperature_bands(warm: DataFrame, width: float = 5.0) -> DataFrame:
    """Net revenue, average net cost and size mix per temperature band."""
    band = (F.floor(F.col("avg_tmpr_c") / F.lit(width)) * F.lit(width)).cast("double")
    sizes = [
        F.count_if(F.col("order_size") == F.lit(c)).alias(c.lower()) for c in schemas.SIZE_CLASSES
    ]
    return (
        warm.where(~F.isnan("avg_tmpr_c"))
        .groupBy(band.alias("band_low"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("real_total_cost").alias("net_revenue"),
            F.avg("real_total_cost").alias("avg_net_cost"),
            *sizes,
        )
    )


def with_promo(warm: DataFrame, threshold: float = schemas.PROMO_TEMPERATURE_C) -> DataFrame:
    """Enriched rows with ``promo_cold_drinks``.  The daily statistics do not
    change which rows exist, so promotion reports skip attaching them."""
    return warm.withColumn("promo_cold_drinks", promo_flag("avg_tmpr_c", threshold))


def promo_days(flagged: DataFrame) -> DataFrame:
    """Restaurant-days that qualify for the promotion, with their sales."""
    return (
        flagged.where(F.col("promo_cold_drinks"))
        .groupBy(*schemas.DAY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("promo_rows"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.sum("real_total_cost").alias("net_revenue"),
            F.min("avg_tmpr_c").alias("min_tmpr_c"),
        )
    )


def warm_day_share(flagged: DataFrame) -> DataFrame:
    """Per restaurant: the share of its rows on promotion days."""
    promo = F.col("promo_cold_drinks")
    return (
        flagged.where(F.col("restaurant_franchise_id").isNotNull())
        .groupBy("restaurant_franchise_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(promo).alias("promo_rows"),
            F.sum(F.when(promo, F.col("real_total_cost"))).alias("promo_net_revenue"),
        )
        .select(
            "restaurant_franchise_id",
            "rows",
            "promo_rows",
            (F.col("promo_rows") / F.col("rows")).alias("promo_share"),
            "promo_net_revenue",
        )
    )


def top_restaurants(warm: DataFrame, k: int = 5) -> DataFrame:
    """Per country, the ``k`` restaurants with the highest net revenue.

    Revenue is aggregated first (one row per country and restaurant), and
    ``row_number() <= k`` lets Spark cut each partition to ``k`` rows per
    country before the window's shuffle.
    """
    revenue = (
        warm.where(F.col("restaurant_franchise_id").isNotNull())
        .groupBy("country", "restaurant_franchise_id")
        .agg(F.sum("real_total_cost").alias("net_revenue"))
        .where(F.col("net_revenue").isNotNull())
    )
    order = Window.partitionBy("country").orderBy(
        F.col("net_revenue").desc(), F.col("restaurant_franchise_id").asc()
    )
    ranked = revenue.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int").alias("rank"), "restaurant_franchise_id", "net_revenue"
    )


def size_mix_by_city(warm: DataFrame) -> DataFrame:
    """Per country, city and size class: rows, orders and net revenue."""
    return warm.groupBy("country", "city", "order_size").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("receipt_id").alias("orders"),
        F.sum("real_total_cost").alias("net_revenue"),
    )


def cell_day_load(prepared_receipts: DataFrame, prepared_weather: DataFrame) -> DataFrame:
    """Per receipt cell-day: receipts, weather readings and the pairs the
    join makes there.  Both sides are counted per key before they meet, so
    the join is between two aggregates and never materialises the pairs."""
    receipts = (
        prepared_receipts.where(
            F.col("date").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        )
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    weather = prepared_weather.groupBy(*schemas.CELL_DAY_KEYS).agg(F.count(F.lit(1)).alias("weather_rows"))
    joined = receipts.join(weather, schemas.CELL_DAY_KEYS, "left")
    rows = F.coalesce(F.col("weather_rows"), F.lit(0).cast("long"))
    return joined.select(
        *schemas.CELL_DAY_KEYS, "receipts", rows.alias("weather_rows"), (F.col("receipts") * rows).alias("pairs")
    )


def promo_uplift(flagged: DataFrame) -> DataFrame:
    """Per franchise: average net cost on promotion days against other days."""
    promo = F.col("promo_cold_drinks")
    grouped = (
        flagged.where(F.col("real_total_cost").isNotNull())
        .groupBy("franchise_id")
        .agg(
            F.count_if(promo).alias("promo_rows"),
            F.count_if(~promo).alias("other_rows"),
            F.avg(F.when(promo, F.col("real_total_cost"))).alias("promo_avg"),
            F.avg(F.when(~promo, F.col("real_total_cost"))).alias("other_avg"),
        )
    )
    uplift = F.when(F.col("other_avg") != 0, F.col("promo_avg") / F.col("other_avg") - 1)
    return grouped.withColumn("uplift", uplift)


def gap_fill(prepared_receipts: DataFrame, prepared_weather: DataFrame) -> DataFrame:
    """Receipt cell-days without a weather row, with the temperature of the
    cell's latest earlier day that has a usable reading.

    An as-of lookup by a window: gap days and usable weather days of a cell
    are unioned and ordered by date, and each gap takes the last usable day
    seen before it.  A window partition holds one cell's days (at most one
    row per calendar day and kind), never raw receipts.
    """
    weather = prepared_weather.where(F.col("date").isNotNull())
    receipt_days = (
        prepared_receipts.where(
            F.col("date").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        )
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    weather_days = weather.select(*schemas.CELL_DAY_KEYS).distinct()
    gaps = receipt_days.join(weather_days, schemas.CELL_DAY_KEYS, "left_anti")
    usable = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    sources = (
        weather.groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.avg(usable).alias("temp"))
        .where(F.col("temp").isNotNull())
    )
    events = gaps.select(
        *schemas.CELL_DAY_KEYS, "receipts", F.lit(None).cast("struct<d:date,t:double>").alias("src")
    ).unionByName(
        sources.select(
            *schemas.CELL_DAY_KEYS,
            F.lit(None).cast("long").alias("receipts"),
            F.struct(F.col("date").alias("d"), F.col("temp").alias("t")).alias("src"),
        )
    )
    order = (
        Window.partitionBy("lat", "lng")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = events.withColumn("last_src", F.last("src", ignorenulls=True).over(order))
    return filled.where(F.col("receipts").isNotNull()).select(
        *schemas.CELL_DAY_KEYS,
        "receipts",
        F.col("last_src.d").alias("source_date"),
        F.col("last_src.t").alias("filled_tmpr_c"),
    )


def warm_spells(prepared_weather: DataFrame, threshold: float = schemas.PROMO_TEMPERATURE_C) -> DataFrame:
    """Runs of consecutive warm days per grid cell (gaps and islands).

    A cell-day is warm when its largest usable reading is above
    ``threshold``.  Consecutive warm days share ``date - row_number``; the
    window partitions hold one cell's warm days.
    """
    usable = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    warm = (
        prepared_weather.where(F.col("date").isNotNull())
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.max(usable).alias("peak"))
        .where(F.col("peak") > F.lit(float(threshold)))
    )
    order = Window.partitionBy("lat", "lng").orderBy("date")
    islands = warm.withColumn("island", F.date_sub("date", F.row_number().over(order).cast("int")))
    return islands.groupBy("lat", "lng", "island").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n")
    ).select(
        "lat", "lng", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
    )


def net_cost_quantiles(warm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per franchise: n and approximate p50, p90, p99 of net cost.

    ``percentile_approx`` merges bounded-size quantile summaries; with
    ``accuracy`` A the rank error is at most n/A.
    """
    cost = F.col("real_total_cost")
    q = F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy)
    return (
        warm.where(cost.isNotNull() & ~F.isnan(cost))
        .groupBy("franchise_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("franchise_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_receipts_per_month(warm: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per restaurant and month: exact rows and the estimated number of
    distinct receipt numbers, from mergeable HyperLogLog sketches."""
    rid = F.when(F.col("receipt_id").isNotNull(), F.xxhash64("receipt_id"))
    return (
        warm.where(F.col("restaurant_franchise_id").isNotNull())
        .groupBy("restaurant_franchise_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(rid, lg_k)).alias("approx_receipts"),
        )
    )


def demand_regression(warm: DataFrame) -> DataFrame:
    """Per franchise: least-squares line of daily orders on the day's peak
    temperature, with its coefficient of determination.

    Observations are restaurant-days (one row each, after aggregation);
    each takes the smallest franchise id among its rows.
    """
    days = (
        warm.where(F.col("restaurant_franchise_id").isNotNull())
        .groupBy(*schemas.DAY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("y"),
            F.max("avg_tmpr_c").alias("x"),
            F.min("franchise_id").alias("franchise_id"),
        )
        .where(~F.isnan("x") & F.col("franchise_id").isNotNull())
        .select("franchise_id", F.col("x"), F.col("y").cast("double").alias("y"))
    )
    grouped = days.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.corr("x", "y").alias("r"),
    )
    fitted = (F.col("n") >= 2) & (F.col("vx") > 0)
    return grouped.select(
        "franchise_id",
        "n",
        F.when(fitted, F.col("slope")).alias("slope"),
        F.when(fitted, F.col("intercept")).alias("intercept"),
        F.when(fitted & (F.col("vy") > 0), F.col("r") * F.col("r")).alias("r2"),
    )


def daily_orders(receipts: DataFrame, weather: DataFrame) -> DataFrame:
    """``restaurant_franchise_id, date, y, x``: orders and temperature of every
    day from a restaurant's first to its last receipt.

    ``receipts`` have their ``date`` and, like ``weather``, positions on the
    weather grid.  Orders are non-NULL receipt numbers; days without receipts
    have none, and the temperature of the place where the restaurant has most
    receipts.  ``x`` is NULL on days without a reading.
    """
    places = (
        receipts.where(F.col("restaurant_franchise_id").isNotNull() & F.col("date").isNotNull())
        .groupBy(*schemas.DAY_KEYS, "lat", "lng")
        .agg(F.count("receipt_id").alias("orders"), F.count(F.lit(1)).alias("weight"))
    )
    usual = F.struct("n", "lat", "lng")
    home = (
        places.groupBy("restaurant_franchise_id", "lat", "lng")
        .agg(F.sum("weight").alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
        .groupBy("restaurant_franchise_id")
        .agg(
            F.max_by("lat", usual).alias("lat"),
            F.max_by("lng", usual).alias("lng"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    calendar = home.select(
        "restaurant_franchise_id", F.explode(F.sequence("first", "last")).alias("date"), "lat", "lng"
    )
    idle = calendar.join(places.select(*schemas.DAY_KEYS), schemas.DAY_KEYS, "left_anti").select(
        *schemas.DAY_KEYS, "lat", "lng", F.lit(0).cast("long").alias("orders"), F.lit(1).cast("long").alias("weight")
    )
    readings = (
        weather.where(F.col("avg_tmpr_c").isNotNull() & ~F.isnan("avg_tmpr_c"))
        .groupBy(*schemas.CELL_DAY_KEYS)
        .agg(F.avg("avg_tmpr_c").alias("tmpr"))
    )
    known = F.when(F.col("tmpr").isNotNull(), F.col("weight"))
    return (
        places.unionByName(idle)
        .join(readings, schemas.CELL_DAY_KEYS, "left")
        .groupBy(*schemas.DAY_KEYS)
        .agg(F.sum("orders").cast("double").alias("y"), (F.sum(F.col("tmpr") * known) / F.sum(known)).alias("x"))
    )


def orders_forecast(days: DataFrame, horizon_days: int = 7, recent_days: int = 28) -> DataFrame:
    """Next-week daily orders per restaurant from its :func:`daily_orders`.

    Per restaurant, the mean of its daily orders is moved by the temperature
    (least squares over the days with a reading) and scaled by a weekday factor
    (the weekday's mean over the overall mean).  The expected temperature is the
    mean of the last ``recent_days`` days; without readings the temperature
    moves nothing.  Forecast days are the ``horizon_days`` days after the
    restaurant's last day.

    A window over each restaurant's days (bounded by the calendar, never by
    receipts) marks its last day; one aggregate per restaurant computes the fit,
    the recent temperature and the seven weekday means.
    """
    per_restaurant = Window.partitionBy("restaurant_franchise_id")
    days = days.withColumn("last_date", F.max("date").over(per_restaurant)).withColumn(
        "dow", F.dayofweek("date")
    )
    recent = F.col("date") > F.date_sub("last_date", recent_days)
    fit = days.groupBy("restaurant_franchise_id").agg(
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("history_days"),
        F.avg("y").alias("mean_y"),
        F.avg("x").alias("mean_x"),
        F.var_pop("x").alias("vx"),
        F.regr_slope("y", "x").alias("slope"),
        F.avg(F.when(recent, F.col("x"))).alias("expected_tmpr_c"),
        F.array(*[F.avg(F.when(F.col("dow") == d, F.col("y"))) for d in range(1, 8)]).alias("dow_means"),
    )
    moved = F.when(F.col("vx") > 0, F.col("slope") * (F.col("expected_tmpr_c") - F.col("mean_x")))
    horizon = fit.select(
        "*",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias(
            "forecast_date"
        ),
    )
    dow_mean = F.element_at(F.col("dow_means"), F.dayofweek("forecast_date"))
    factor = F.when(
        F.col("mean_y") > 0, F.coalesce(dow_mean, F.col("mean_y")) / F.col("mean_y")
    ).otherwise(F.lit(1.0))
    expected = F.greatest(F.lit(0.0), (F.col("mean_y") + F.coalesce(moved, F.lit(0.0))) * factor)
    return horizon.select(
        "restaurant_franchise_id",
        "forecast_date",
        "expected_tmpr_c",
        expected.alias("expected_orders"),
        "history_days",
    )


def forecast_backtest(days: DataFrame, holdout_days: int = 7, recent_days: int = 28) -> DataFrame:
    """Held-out accuracy of :func:`orders_forecast`, per restaurant.

    The last ``holdout_days`` of each restaurant's :func:`daily_orders` are held
    out; the forecast is fitted on the days before and compared with them.
    ``mae`` is the forecast's mean absolute error, ``baseline_mae`` that of
    always predicting the training days' mean.
    """
    last = F.max("date").over(Window.partitionBy("restaurant_franchise_id"))
    days = days.withColumn("held", F.col("date") > F.date_sub(last, holdout_days))
    train = days.where(~F.col("held")).drop("held")
    held = days.where("held").select(
        "restaurant_franchise_id", F.col("date").alias("forecast_date"), F.col("y").alias("actual")
    )
    baseline = train.groupBy("restaurant_franchise_id").agg(F.avg("y").alias("baseline"))
    forecast = orders_forecast(train, holdout_days, recent_days)
    compared = held.join(forecast, ["restaurant_franchise_id", "forecast_date"]).join(
        baseline, "restaurant_franchise_id"
    )
    return compared.groupBy("restaurant_franchise_id").agg(
        F.count(F.lit(1)).alias("days_compared"),
        F.avg(F.abs(F.col("expected_orders") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
    )
