"""Searching for many phrases at once finds what a filter for each one finds."""

import pytest

from martlane.operators.phrases import find_phrases
from martlane.operators.transforms import filter_like

PHRASES = ["he", "she", "hers", "s", "100%", "_", "é", "é", "a\\b", "", None, "he", "missing", "two words"]
TITLES = ["ushers", "She said 100% é", "he he", "", None, "é_", "a\\b two words", "ushers", "😀s"]


@pytest.mark.parametrize("most", [1000, 7])
def test_equals_one_filter_per_phrase(spark, most):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(TITLES)], "id long, title string")
    phrases = spark.createDataFrame([(p,) for p in PHRASES], "p string")
    found = sorted((r.phrase, r.id) for r in find_phrases(rows, "title", phrases, most).collect())
    assert found == sorted((p, r.id) for p in {p for p in PHRASES if p} for r in filter_like(rows, "title", p).collect())
    assert find_phrases(rows, "title", phrases.limit(0)).count() == 0
