"""Audience reports against plain Python over the same parsed lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from enrichkit.plans import employees
from enrichkit.plans.feed_reports import quoted_records
from enrichkit.sources.landing import read_table

FIELDS = ["UserId", "ImpressionId", "AdvertiserId", "CountryId", "Time", "CustomTargeting"]


def event_time(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f") if len(text) == 26 else None
    except ValueError:
        return None


def whole_number(text: str) -> int | None:
    return int(text) if text.strip(" ").isdigit() else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root):
    lines = read_table(spark, os.path.join(data_root, request.param), "impression_lines")
    order = ["arrived_at", "file_path", "line_no"]
    return lines, quoted_records(lines.where("line is not null"), FIELDS, keep=order).collect()


def test_employees_by_country_and_gender(spark):
    # Made-up staff: a repeated line, an empty gender and an empty country.
    staff = ["1,Ann,d1,AA,F,1980,5", "1,Ann,d1,AA,F,1980,5", "2,Bo,d1,AA,,1990,5", "3,Cy,d1,AA,M,1970,5", "4,Di,d1,BB,F,1970,5"]
    lines = spark.createDataFrame([("e", n, dt.datetime(2026, 1, 1), line) for n, line in enumerate(staff)],
                                  "file_path string, line_no long, arrived_at timestamp, line string")
    departments = spark.createDataFrame([("d", 1, dt.datetime(2026, 1, 1), "d1,Sales,1990")], lines.schema)
    found = {tuple(r) for r in employees.employees_by_country_gender(lines, departments).collect()}
    assert found == {("AA", "F", 2, 1), ("AA", None, 1, 1), ("AA", "M", 1, 1), ("BB", "F", 1, 1)}
