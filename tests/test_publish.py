"""Results published by one application and opened by another."""

import json
import os
import subprocess
import sys

import pytest

from trafficlens.plans import jobs, publish
from trafficlens.sources import runs
from trafficlens.sources.files import MissingTableError

LATER = """
import json, sys
from trafficlens.plans import publish
from trafficlens.session import local_session
spark = local_session(2, 2)
place = sys.argv[1]
found = {r.name: [r.rows, r.columns] for r in publish.published(spark, place).collect()}
model = publish.open_forecaster(spark, place)
first = publish.M.forecast_slots(model, publish.open_table(spark, place, "hotspots"), months=(3,), hours=(9,))
print(json.dumps([found, sorted(map(list, first.collect()))]))
"""


def test_a_later_application_finds_everything(spark, data_dir, tmp_path):
    root, place = f"{data_dir}/sf0.001", str(tmp_path)
    publish.publish(spark, root, place)
    for name, build in publish.TABLES.items():
        table, expected = publish.open_table(spark, place, name), build(spark, root)
        assert table.columns == expected.columns
        assert table.exceptAll(expected).count() == expected.exceptAll(table).count() == 0
    env = {**os.environ, "PYTHONPATH": os.getcwd()}
    out = subprocess.run([sys.executable, "-c", LATER, place], env=env, capture_output=True, text=True, timeout=300)
    found, forecasts = json.loads(out.stdout.splitlines()[-1])
    assert found["forecaster"] == [jobs.forecast_hotspots(spark, root).count(), jobs.forecast_hotspots(spark, root).columns]
    assert found["tickets"][0] == jobs.ingest_violations(spark, root).count()
    expected = jobs.forecast_hotspots(spark, root).where("month = 3 and hour = 9")
    assert forecasts == sorted(map(list, expected.collect()))


def test_a_table_is_replaced_as_a_whole(spark, tmp_path):
    folder = str(tmp_path / "t")
    with pytest.raises(MissingTableError):
        runs.read(spark, folder)
    runs.replace(spark.range(5), folder)
    runs.replace(spark.range(2), folder)
    # a run that was never completed is not seen, nor is its number used again
    (tmp_path / "t/run=00000003").mkdir()
    assert runs.read(spark, folder).count() == 2
    runs.replace(spark.range(0), folder)
    assert runs.complete_runs(spark, folder)[-1] == "run=00000004"
    assert runs.read(spark, folder).count() == 0
