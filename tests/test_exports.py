"""CSV exports as they arrive: any column order, odd text and unreadable values."""

import pytest

from trafficlens.plans import jobs
from trafficlens.sources.exports import import_tickets_csv, read_tickets_csv
from trafficlens.sources.files import MissingTableError


def test_values_keep_every_character_and_bad_rows_go_to_quarantine(spark, tmp_path):
    # made-up tickets
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/a/one.csv").write_bytes(
        b'id,location,latitude,received_at\n1," two\nlines, ""q"" \\ ",12.9,2024-01-02T03:04:05.123456Z\n2,"",NaN,2024-01-02T03:04:05Z\n'
        b'3,,,2024-01-02T03:04:05Z\nx7,NA,12.9,2024-01-02T03:04:05Z\n5,-,12.9,yesterday\n')
    (tmp_path / "in/two.csv").write_text("remarks,latitude,id,location\n\"a,b\",1e1,6,\"cr\r\nlf\"\n,12.5,7,ನಗರ ,too,many\n", newline="")
    rows = read_tickets_csv(spark, str(tmp_path / "in")).collect()
    good = {r.id: r for r in rows if not r.reasons}
    assert {i: r.location for i, r in good.items()} == {1: ' two\nlines, "q" \\ ', 2: "", 3: None, 6: "cr\r\nlf"}
    assert (good[1].received_at.microsecond, good[3].latitude, good[6].latitude, good[6].received_at) == (123456, None, 10.0, None)
    assert sorted(r.reasons[0].split(":")[0] for r in rows if r.reasons) == ["fields", "id", "received_at"]
    got = import_tickets_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert got.count() == 4 and spark.read.parquet(f"{tmp_path}/out/violations_quarantine.parquet").count() == 3
    assert jobs.ingest_funnel(spark, str(tmp_path / "out")).first()[0] == 4


def test_a_folder_without_files_is_an_error(spark, tmp_path):
    with pytest.raises(MissingTableError):
        read_tickets_csv(spark, str(tmp_path))
