"""Daily market reports against a plain count per local day, over days on which clocks change."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from wattlane.operators import market

ZONES = {"FR": "Europe/Paris", "IN": "Asia/Kolkata", "XX": None}


def test_reports_follow_local_days(spark):
    """Made-up prices around the last Sundays of March and October 2023, one hour missing."""
    starts = [dt.datetime(2023, month, day, tzinfo=dt.timezone.utc) for month, day in ((3, 25), (10, 28))]
    hours = [s + dt.timedelta(hours=k) for s in starts for k in range(72) if k != 60]
    rows = [(zone, h, float(k % 7 - 2), None if k % 5 == 0 else float(k % 5 - 1), float(k % 3), 0.0) for zone in ZONES for k, h in enumerate(hours)]
    table = spark.createDataFrame(rows, "country_code string, period_start timestamp, price_eur_mwh double, load_mw double, Wind double, Solar double")
    zones = spark.createDataFrame([(z, t) for z, t in ZONES.items() if t], "zone_code string, tz_name string")
    days = defaultdict(list)
    for zone, hour, *values in rows:
        days[zone, hour.astimezone(ZoneInfo(ZONES[zone] or "UTC")).date()].append((hour, *values))
    found = {(r.country_code, r.delivery_day): r for r in market.daily_report(table, zones).collect()}
    assert set(found) == set(days)

    def weighted(own, column):
        used = [(h[1], h[column]) for h in own if (h[column] or 0) > 0]
        return sum(p * w for p, w in used) / sum(w for _, w in used) if used else None

    for (zone, day), own in days.items():
        r, clock = found[zone, day], ZoneInfo(ZONES[zone] or "UTC")
        peak = [h[1] for h in own if 8 <= h[0].astimezone(clock).hour < 20]
        around = [dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=k) for k in range(-30, 54)]
        assert r.complete == (len(own) == sum(h.astimezone(clock).date() == day for h in around))
        assert (r.hours, r.negative_hours) == (len(own), sum(h[1] < 0 for h in own))
        expected = [sum(h[1] for h in own) / len(own), sum(peak) / len(peak) if peak else None, weighted(own, 2), weighted(own, 3), None]
        assert [r.base_price, r.peak_price, r.load_price, r.wind_price, r.solar_price] == [e if e is None else pytest.approx(e) for e in expected]
    assert {found["FR", dt.date(2023, 3, 26)].hours, found["FR", dt.date(2023, 10, 29)].hours} == {23, 25}
