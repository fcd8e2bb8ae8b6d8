"""Paged API reads in waves, file sources, and held-out accuracy of the tip model."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripmart.plans import ml
from tripmart.sources.files import csv_scan_typed
from tripmart.sources.remote import fetch_files
from tripmart.sources.tables import read_table
from tripmart import schemas


def _feed(folder: str, endpoint: str, pages: dict[int, list]) -> None:
    os.makedirs(os.path.join(folder, endpoint), exist_ok=True)
    for page, records in pages.items():
        with open(os.path.join(folder, endpoint, f"{page}.json"), "w") as fh:
            json.dump(records, fh)


def test_typed_csv_fails_on_reordered_header(spark, scratch):
    path = os.path.join(scratch, "reordered.csv")
    names = [f.name for f in schemas.GREEN_CSV.fields]
    with open(path, "w") as fh:
        fh.write(",".join([names[1], names[0]] + names[2:]) + "\n")
        fh.write(",".join(["2019-01-01 00:00:00", "2"] + [""] * (len(names) - 2)) + "\n")
    df = csv_scan_typed(spark, path, schemas.GREEN_CSV)
    try:
        df.collect()
        raise AssertionError("a reordered header must fail")
    except Exception as err:
        assert "header" in str(err).lower() or "schema" in str(err).lower()


def test_remote_fetch_reports_each_file(spark, scratch):
    src = os.path.join(scratch, "remote.bin")
    with open(src, "wb") as fh:
        fh.write(b"x" * 1000)
    manifest = spark.createDataFrame([("good.bin", "file://" + src), ("gone.bin", "file://" + src + ".missing")],
                                     "file_name string, url string")
    landing = tempfile.mkdtemp(prefix="run-", dir=scratch)
    status = {r["file_name"]: r for r in fetch_files(manifest, landing, retries=2, backoff=0.0).collect()}
    assert status["good.bin"]["status"] == "landed" and status["good.bin"]["size_bytes"] == 1000
    assert status["gone.bin"]["status"] == "failed" and status["gone.bin"]["attempts"] == 2
    assert os.path.getsize(os.path.join(landing, "good.bin")) == 1000


def test_tip_model_beats_the_mean_on_held_out_year(spark, root):
    scored = ml.tip_model_job(spark, root)
    usable = ml.usable_trips(read_table(spark, root, "yellow_trips"))
    assert scored.count() == ml.year_rows(usable, 2020).count()
    model_rmse, mean_rmse = ml.rmse_against_mean(scored, ml.year_rows(usable, 2019))
    assert model_rmse <= 0.8 * mean_rmse
    assert scored.where(F.col("predicted_tip").isNull()).count() == 0
