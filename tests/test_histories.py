"""Place histories, pollution episodes, forecasts and landing folders on small made-up inputs with worked results."""

import datetime as dt
import gzip
import hashlib
import json
import os

import pytest
from aerolake import jobs
from aerolake.operators import episodes
from aerolake.streaming.folders import landing_folder_load, landing_folder_refresh

HOUR = dt.timedelta(hours=1)


def test_forecast_beats_the_median_and_covers_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = jobs.station_aqi_forecast(spark, root).toPandas()
    scored = jobs.readings_wide(spark, root).where("aqi > 0").select("index_record_ts", "aqi").toPandas()
    times = sorted(scored["index_record_ts"].unique())
    cut = times[-(-len(times) * 4 // 5) - 1]
    assert len(found) == (scored["index_record_ts"] > cut).sum() >= 500
    assert (found["predicted_aqi"] > 0).all()
    median = scored.loc[scored["index_record_ts"] <= cut, "aqi"].median()
    assert (found["predicted_aqi"] - found["aqi"]).abs().mean() <= 0.75 * (found["aqi"] - median).abs().mean()


def _land(folder, name, body, modified):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(body.encode()) if name.endswith(".gz") else body.encode())
    seconds = modified.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (seconds, seconds))
