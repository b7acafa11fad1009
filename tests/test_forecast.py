"""The orders forecast against a brute-force pandas computation."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from coldbrew.functions import with_lenient_time
from coldbrew.plans import reports
from coldbrew.sources import read_receipts, read_weather
from tests.helpers import data_dir


def _grid(values: pd.Series) -> pd.Series:
    return (values * 100).round().astype("Int64")


def daily_orders(spark, tables: str) -> dict:
    """Per restaurant, orders and temperature of each day from its first to its last."""
    receipts = with_lenient_time(read_receipts(spark, tables), "date_time", date="date").distinct().toPandas()
    receipts = receipts[receipts["restaurant_franchise_id"].notna() & receipts["date"].notna()]
    weather = read_weather(spark, tables).toPandas().dropna()
    days = pd.to_datetime(weather["wthr_date"].astype(int).astype(str), format="%Y%m%d", errors="coerce").dt.date
    tmpr = weather.groupby([days, _grid(weather["lat"]), _grid(weather["lng"])])["avg_tmpr_c"].mean().to_dict()
    receipts["cell"] = list(zip(_grid(receipts["lat"]), _grid(receipts["lng"]), strict=True))
    out = {}
    for rid, rows in receipts.groupby("restaurant_franchise_id"):
        usual = max((n, cell) for cell, n in rows["cell"].value_counts().items() if pd.notna(cell[0]) and pd.notna(cell[1]))[1]
        by_day, table, day = dict(list(rows.groupby("date"))), [], rows["date"].min()
        while day <= rows["date"].max():
            here = by_day.get(day)
            cells = [usual] if here is None else here["cell"]
            found = [tmpr[(day, *cell)] for cell in cells if (day, *cell) in tmpr]
            table.append((day, 0.0 if here is None else float(here["receipt_id"].count()), np.mean(found) if found else np.nan))
            day += datetime.timedelta(days=1)
        out[rid] = pd.DataFrame(table, columns=["date", "y", "x"])
    return out


def forecast(g: pd.DataFrame, horizon: int = 7, recent: int = 28) -> dict:
    last, mean = g["date"].max(), g["y"].mean()
    seen = g[g["x"].notna()]
    expected = g[g["date"] > last - datetime.timedelta(days=recent)]["x"].mean()
    moved = 0.0
    if len(seen) and np.var(seen["x"]) > 0 and not np.isnan(expected):
        moved = np.cov(seen["x"], seen["y"], bias=True)[0, 1] / np.var(seen["x"]) * (expected - seen["x"].mean())
    weekdays = g.groupby([day.isoweekday() for day in g["date"]])["y"].mean()
    days = [last + datetime.timedelta(days=k) for k in range(1, horizon + 1)]
    return {day: max(0.0, (mean + moved) * (weekdays.get(day.isoweekday(), mean) / mean if mean > 0 else 1.0)) for day in days}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    history = daily_orders(spark, tables)
    expected = {(rid, day): value for rid, g in history.items() for day, value in forecast(g).items()}
    rows = reports.daily_orders_forecast(spark, tables).collect()
    got = {(r.restaurant_franchise_id, r.forecast_date): r.expected_orders for r in rows}
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-9)
    assert {r.restaurant_franchise_id: r.history_days for r in rows} == {rid: len(g) for rid, g in history.items()}


def test_backtest_matches_brute_force(spark):
    tables = data_dir("sf0.01")
    expected = {}
    for rid, g in daily_orders(spark, tables).items():
        train, held = g[:-7], g[-7:]
        if len(train):
            found = forecast(train)
            errors = [abs(found[day] - y) for day, y in zip(held["date"], held["y"], strict=True)]
            expected[rid] = (len(held), np.mean(errors), (held["y"] - train["y"].mean()).abs().mean())
    got = {r.restaurant_franchise_id: (r.days_compared, r.mae, r.baseline_mae) for r in reports.daily_orders_backtest(spark, tables).collect()}
    assert set(got) == set(expected)
    for rid, values in expected.items():
        assert got[rid] == pytest.approx(values, rel=1e-6, abs=1e-9)
