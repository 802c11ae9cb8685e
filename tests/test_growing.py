"""Clusters that grow batch by batch against clustering all cells at once."""

import os
import random

import pytest

from tests.test_dbscan import brute_force
from trafficlens.operators import growing
from trafficlens.sources import runs


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("eps, least", [(5, 3), (4, 9)])
def test_labels_equal_a_full_clustering_after_each_batch(spark, tmp_path, monkeypatch, eps, least):
    monkeypatch.setattr(growing, "TILE_CELLS", 64)
    rng, cells, folder = random.Random(eps), set(), f"{tmp_path}/clusters"
    for batch in range(4):
        centre = (rng.randint(0, 300), rng.randint(0, 300))
        added = {(centre[0] + rng.randint(-40, 40), centre[1] + rng.randint(-40, 40)) for _ in range(350)} | set(rng.sample(sorted(cells), min(20, len(cells))))
        before = files(f"{folder}/cells")
        rows = spark.createDataFrame([*added, *list(added)[:5], (None, 1)], "lat_cell long, lon_cell long")
        growing.add_cells(rows, folder, f"month-{batch}", eps, least)
        assert before.items() <= files(f"{folder}/cells").items()
        assert growing.add_cells(rows, folder, f"month-{batch}", eps, least) == []
        cells |= added
        labels, core = brute_force(cells, eps, least)
        got = growing.labelled_cells(spark, folder).collect()
        assert len(got) == len(cells)
        assert {(r.lat_cell, r.lon_cell): r.cluster_id for r in got} == labels
        assert {(r.lat_cell, r.lon_cell) for r in got if r.is_core} == core


def test_far_clusters_are_neither_read_nor_written(spark, tmp_path):
    folder = f"{tmp_path}/clusters"
    row = lambda at: spark.createDataFrame([(at, at + i) for i in range(4)], "lat_cell long, lon_cell long")
    growing.add_cells(row(1000), folder, "first")
    growing.add_cells(row(90000), folder, "second")
    # a damaged file of the far cluster does no harm to further batches near the other
    for name in files(f"{folder}/cells/{runs.complete_runs(spark, f'{folder}/cells')[0]}"):
        if name.endswith(".parquet"):
            with open(name, "wb") as f:
                f.write(b"damaged")
    assert growing.add_cells(row(90001), folder, "third")
    far = growing._tile(growing.F.lit(90000), growing.F.lit(90000))
    tile = spark.range(1).select(far).first()[0]
    assert runs.read(spark, f"{folder}/cells", growing.CELLS, [tile]).count() == 8


def test_no_cells_yet(spark, tmp_path):
    assert growing.labelled_cells(spark, f"{tmp_path}/none").count() == 0


def test_intermediate_tables_hold_no_pairs_of_cells(spark, tmp_path, monkeypatch):
    sizes, write = [], growing.materialize

    def counted(df, name):
        out = write(df, name)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(growing, "materialize", counted)
    square = spark.range(900).selectExpr("id div 30 as lat_cell", "id % 30 as lon_cell")
    growing.add_cells(square, f"{tmp_path}/clusters", "first")
    assert 900 <= max(sizes) < 2 * 900
