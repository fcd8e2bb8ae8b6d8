"""Feeds that are read on from where they stood, profile fetches with retries, and loads that replace their table."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.operators.quality import DataTestFailure
from tripmart.plans import feeds, interval


def _replayed(rows) -> Counter:
    """The stored records after all crawls, page by page in plain Python."""
    stored: dict = {}
    for crawl in sorted({r["crawl"] for r in rows}):
        answers: dict = {}
        for r in sorted((r for r in rows if r["crawl"] == crawl), key=lambda r: (r["fetched_at"], r["response_id"])):
            body = json.loads(r["body"]) if r["status"] == 200 and r["body"] else None
            if isinstance(body, list):
                answers.setdefault((r["endpoint"], r["page"]), body)
        for endpoint in {r["endpoint"] for r in rows if r["crawl"] == crawl}:
            page = max((p for e, p in stored if e == endpoint), default=1)
            while answers.get((endpoint, page)):
                stored[endpoint, page] = crawl, answers[endpoint, page]
                page += 1
    return Counter((e, p, crawl, x.get("trip_no"), x.get("vendor_name"), x.get("pickup_at"), x.get("payment"), x.get("total"))
                   for (e, p), (crawl, records) in stored.items() for x in records)


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_resumed_feeds_hold_what_a_page_by_page_reader_takes(spark, scale, request):
    root = request.getfixturevalue(scale)
    expected = _replayed(spark.read.parquet(f"{root}/feed_pages.parquet").collect())
    rows = feeds.api_trips_resume_job(spark, root).withColumn("pickup_at", F.date_format("pickup_at", "yyyy-MM-dd HH:mm:ss"))
    assert Counter(map(tuple, rows.collect())) == expected


def test_payment_file_replaces_the_table_and_failing_checks_keep_it(spark, scratch):
    def load(text):
        with open(f"{scratch}/payments.csv", "w") as out:
            out.write("payment_type_id,payment_type_name\n" + text)
        return sorted(map(tuple, interval.load_payment_file(spark, f"{scratch}/payments.csv", f"{scratch}/payments").collect()))

    assert load("1,card\n2,cash\n") == [(1, "card"), (2, "cash")]
    assert load("3, NA \n4,null\n") == [(3, " NA "), (4, "null")]
    with pytest.raises(DataTestFailure, match="payment_type_id"):
        load("1.5,card\n")
    assert spark.read.parquet(f"{scratch}/payments").count() == 2
