"""Listing a real landing folder through Spark and classifying its entries."""

from __future__ import annotations

import os

import pytest

from cabtrail.sources import landing


def _build_landing(spark, root):
    data = os.path.join(root, "2022", "01")
    spark.createDataFrame([(1,)], "VendorID bigint").coalesce(1).write.parquet(os.path.join(root, "_staging"))
    part = [f for f in os.listdir(os.path.join(root, "_staging")) if f.endswith(".parquet")][0]
    os.makedirs(data)
    with open(os.path.join(root, "_staging", part), "rb") as fh:
        payload = fh.read()
    with open(os.path.join(data, "trips_2022-01_00000.parquet"), "wb") as fh:
        fh.write(payload)
    # Made-up stray entries of the kinds that reach landing folders.
    open(os.path.join(data, "_SUCCESS"), "wb").close()
    open(os.path.join(data, ".trips_2022-01_00000.parquet.crc"), "wb").write(b"x")
    open(os.path.join(data, "trips_2022-01_00001.parquet"), "wb").close()
    return data


def test_listing_hides_markers_and_flags_strays(spark, scratch):
    root = os.path.join(scratch, "landing")
    data = _build_landing(spark, root)
    statuses = {
        r["file_name"]: r["status"]
        for r in landing.source_manifest(landing.list_landing(spark, data)).collect()
    }
    # Markers and the zero-byte file are not listed at all.
    assert statuses == {"trips_2022-01_00000.parquet": "data"}
    assert landing.loadable_files(spark, data) == [
        p for p in [r["path"] for r in landing.list_landing(spark, data).collect()] if p.endswith("00000.parquet")
    ]

    with open(os.path.join(data, "TRIPS_2022-01_00002.PARQUET"), "wb") as fh:
        fh.write(b"not really parquet")
    with pytest.raises(landing.LandingRejected, match="PARQUET"):
        landing.loadable_files(spark, data)
    checks = {r["folder"].rsplit("/", 1)[-1]: r for r in landing.landing_folder_check(landing.list_landing(spark, data)).collect()}
    assert checks["01"]["loadable"] is False and checks["01"]["first_rejected"] == "TRIPS_2022-01_00002.PARQUET"
