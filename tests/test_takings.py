"""Takings kept current from API responses that arrive in any order."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tripmart.streaming import receipts

# Made up for these tests: (crawl, page, status, totals on the page).  Page 2 was half full in the first crawl.
RESPONSES = [(1, 1, 503, None), (1, 1, 200, [1.0, 2.0]), (1, 1, 200, [50.0]), (1, 2, 200, [4.0]), (1, 3, 200, []),
             (2, 2, 200, [4.0, 8.0]), (2, 3, 200, [16.0, None]), (2, 4, 200, []), (2, 5, 200, [99.0])]


def _frame(spark, numbers):
    rows = []
    for n in numbers:
        crawl, page, status, totals = RESPONSES[n]
        body = None if totals is None else json.dumps(
            [{"trip_no": 1, "pickup_at": "2020-01-02 03:04:05", "payment": " Cash", "total": t} for t in totals])
        rows.append((n, "feed", crawl, page, dt.datetime(2020, 1, 1, 0, n), status, body))
    return spark.createDataFrame(rows, receipts.RESPONSES)


def _takings(spark, path):
    return [tuple(r) for r in receipts.read_takings(spark, path).collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_the_same_takings(spark, scratch, seed):
    order = random.Random(seed).sample(range(len(RESPONSES)), len(RESPONSES))
    for batch in range(3):
        receipts.take_in_responses(_frame(spark, order[batch::3]), batch, scratch)
    assert _takings(spark, scratch) == [(dt.date(2020, 1, 2), "cash", 6, 31.0)]


def test_pages_behind_a_gap_wait_and_a_repeated_batch_changes_nothing(spark, scratch):
    day = dt.date(2020, 1, 2)
    receipts.take_in_responses(_frame(spark, [3, 4]), 0, scratch)
    assert _takings(spark, scratch) == []
    for _ in range(2):
        receipts.take_in_responses(_frame(spark, [0, 2]), 1, scratch)
        assert _takings(spark, scratch) == [(day, "cash", 2, 54.0)]
    for _ in range(2):  # an earlier answer to page 1 comes in late and replaces the other one
        receipts.take_in_responses(_frame(spark, [1]), 2, scratch)
        assert _takings(spark, scratch) == [(day, "cash", 3, 7.0)]
    receipts.take_in_responses(_frame(spark, []), 3, scratch)
    assert _takings(spark, scratch) == [(day, "cash", 3, 7.0)]
