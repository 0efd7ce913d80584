"""Reports hold every row, however many there are."""

import pytest

from martlane.reports import store_report


def test_reports_are_stored_whole(spark):
    assert store_report(spark.range(250), "made-up").count() == 250
