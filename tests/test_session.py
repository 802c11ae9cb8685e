"""Shared intermediates: one build per key, also after a failure and for callers at once."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from trafficlens.plans import jobs
from trafficlens.session import memo


def test_failed_build_can_be_repeated(spark):
    calls = []

    def build():
        calls.append(1)
        if len(calls) == 1:
            raise OSError("made up for the test")
        return "built"

    with pytest.raises(OSError):
        memo(spark, "fails-once", build)
    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(lambda _: memo(spark, "fails-once", build), range(8))) == {"built"}
    assert len(calls) == 2


def test_ingestion_after_a_failed_write(spark, data_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    spark.read.parquet(f"{data_dir}/sf0.001/violations.parquet").write.parquet(f"{root}/violations.parquet")
    write = jobs.FD.quarantined_tickets

    def fail(_):
        raise OSError("made up for the test")

    monkeypatch.setattr(jobs.FD, "quarantined_tickets", fail)
    with pytest.raises(OSError):
        jobs.ingest_violations(spark, root)
    monkeypatch.setattr(jobs.FD, "quarantined_tickets", write)
    kept = jobs.ingest_violations(spark, root).count()
    assert kept == jobs.ingest_funnel(spark, root).first()["rows_in_box"]
