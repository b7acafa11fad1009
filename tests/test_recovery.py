"""Nearest stations, repaired receipts and busy periods."""

import datetime
import math
import random

import pytest

from coldbrew.functions import lenient_timestamp, lenient_timestamp_as
from coldbrew.operators.periods import busy_periods
from coldbrew.operators.repair import usual_positions
from coldbrew.operators.stations import nearest_readings
from coldbrew.plans import recovery, recovery_sql
from coldbrew.plans.quality import quarantined_receipts
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql
from tests.test_plans import plan_text

T = datetime.datetime


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["nearest_station_enrichment", "repaired_enrichment", "restaurant_busy_periods"])
def test_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    found = getattr(recovery, name)(spark, tables)
    assert_same_rows(rows_of_spark(found), rows_of_sql(duck(tables), getattr(recovery_sql, f"{name.upper()}_SQL")))


def _distance(a, b):
    (lat, lng), (other_lat, other_lng) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lng - lng) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))) + 0.5)


@pytest.mark.parametrize("reach", [5_000, 400_000])
def test_nearest_readings_match_a_full_comparison(spark, reach):
    pick = random.Random(reach)
    spread = reach / 100_000
    centres = [(0, 0), (52.5, 13.4), (-17, 180), (71, -179.99), (89.99, 20), (-89.5, -100), (90, 0), (-90, 5)]

    def near(lat, lng):
        lat = max(-90.0, min(90.0, lat + pick.uniform(-spread, spread)))
        wide = spread / max(math.cos(math.radians(lat)), 0.001)
        return lat, (lng + pick.uniform(-wide, wide) + 180) % 360 - 180

    places = [near(*centre) for centre in centres for _ in range(25)] + [(95.0, 0.0), (None, 1.0), (float("nan"), 1.0), (0.0, 181.0)]
    stations = [(*near(*centre), float(n)) for centre in centres for n in range(25)]
    stations += [(*stations[0][:2], -5.0), (0.0, 500.0, 1.0), (0.0, float("nan"), 1.0)]
    day, other = datetime.date(2022, 6, 1), datetime.date(2022, 6, 2)
    found = nearest_readings(
        spark.createDataFrame([(day, *place) for place in places], "date date, lat double, lng double"),
        spark.createDataFrame([(day, *s) for s in stations] + [(other, *p, 1.0) for p in places[:9]], "date date, lat double, lng double, avg_tmpr_c double"),
        reach,
    )
    expected = {}
    for place in places[:-4]:
        best = min((_distance(place, station[:2]), *station) for station in stations[:-2])
        if best[0] <= reach:
            expected[place] = best
    assert len(expected) > 100
    assert {(r.lat, r.lng): (r.distance_m, r.station_lat, r.station_lng, r.avg_tmpr_c) for r in found.collect()} == expected


def test_formats_are_read_leniently(spark):
    cases = [
        ("dd/MM/yyyy", "31/02/2022 later", T(2022, 3, 3)),
        ("dd/MM/yyyy", "2022-02-01", None),
        ("yyyy-MM-dd'T'HH:mm:ss", "2022-3-7T9:5:1Z", T(2022, 3, 7, 9, 5, 1)),
        ("yyyy-MM-dd", " 2022-12-32", T(2023, 1, 1)),
        ("yyyyMMddHH", "2022060125", T(2022, 6, 2, 1)),
        ("HH 'o''clock,' dd.MM.yyyy", "7 o'clock, 1.2.2022", T(2022, 2, 1, 7)),
        ("yyyy-MM-dd", None, None),
        ("yyyy-MM-dd", "99999999999999999999-1-1", None),
    ]
    for pattern, text, expected in cases:
        row = spark.createDataFrame([(text,)], "t string").select(lenient_timestamp_as("t", pattern)).first()
        assert row[0] == expected, (pattern, text)
    texts = spark.createDataFrame([(t,) for t in ("2022-02-30 24:61:1", "2022-1-2 3:4:5 UTC", "2022-01-02", "x", "")], "t string")
    same = lenient_timestamp("t").eqNullSafe(lenient_timestamp_as("t", "yyyy-MM-dd HH:mm:ss"))
    assert all(row[0] for row in texts.select(same).collect())
    for pattern in ("yy-MM-dd", "yyyy-MMM EEE", "dd/dd"):
        with pytest.raises(ValueError):
            lenient_timestamp_as("t", pattern)


def test_usual_position_ties_go_to_the_smallest(spark):
    rows = [("R", 2.004, 1.0), ("R", 1.0, 9.0), ("R", 1.0, 3.0), ("R", None, 0.0), ("S", 5.0, None), (None, 1.0, 1.0)]
    found = usual_positions(spark.createDataFrame(rows, "restaurant_franchise_id string, lat double, lng double")).collect()
    assert [(r.restaurant_franchise_id, r.usual.lat, r.usual.lng) for r in found] == [("R", 1.0, 3.0)]


def test_every_quarantined_receipt_is_recovered_or_kept(spark, tmp_path):
    tables = data_dir("odd")
    recovered, kept = recovery.write_repaired(spark, tables, str(tmp_path))
    before, kept = quarantined_receipts(spark, tables), spark.read.parquet(kept)
    assert kept.schema == before.schema
    left = rows_of_spark(before) - rows_of_spark(kept)
    assert left.total() == spark.read.parquet(recovered).count() > 0 and kept.count() + left.total() == before.count()


def test_busy_periods_of_made_up_receipts(spark):
    rows = [  # one restaurant in two spellings; a run over midnight; exactly 15 minutes apart
        (1, "res-1 ", "2022-01-01 23:50:00", 10.0), (2, "RES-1", "2022-01-02 00:04:59", None), (2, "RES-1", "2022-01-02 00:04:59", None),
        (3, "RES-1", "2022-01-02 00:19:59", 5.0), (4, "RES-1", "2022-01-02 00:20:00", 6.0), (5, "RES-2", "2022-01-02 00:20:00", 6.0),
        (6, None, "2022-01-02 00:20:00", 6.0), (7, None, "2022-01-02 00:20:00", 6.0), (8, "RES-2", "??", 1.0),
    ]
    receipts = spark.createDataFrame([(*row, 0.5) for row in rows], "id long, restaurant_franchise_id string, date_time string, total_cost double, discount double")
    found = sorted(map(tuple, busy_periods(receipts).collect()))
    assert found == [
        ("RES-1", T(2022, 1, 1, 23, 50), T(2022, 1, 2, 0, 4, 59), 2, 5.0),
        ("RES-1", T(2022, 1, 2, 0, 19, 59), T(2022, 1, 2, 0, 20), 2, 5.5),
    ]
    assert busy_periods(receipts.limit(0)).count() == 0


def test_readings_are_not_broadcast(spark):
    """They are entered in nine cells each, far more than their table's size tells."""
    day = datetime.date(2022, 6, 1)
    places = spark.createDataFrame([(day, 1.0, 1.0)], "date date, lat double, lng double")
    readings = spark.createDataFrame([(day, 1.0, 1.0, 20.0)], "date date, lat double, lng double, avg_tmpr_c double")
    found = nearest_readings(places, readings)
    assert "Broadcast" not in plan_text(found)
    assert found.first().avg_tmpr_c == 20.0
