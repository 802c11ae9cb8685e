"""Distributed DBSCAN over cells against a brute-force reference on built cells."""

import random

import pytest

from trafficlens.operators import dbscan
from trafficlens.operators.dbscan import TILE_CELLS, RoundLimitError, dbscan_cells, dbscan_settings, near_blocks


def brute_force(cells, eps, min_cells):
    pts = sorted(set(cells))
    s = set(pts)
    r = int(eps)
    nb = {p: [(p[0] + dy, p[1] + dx) for dy in range(-r, r + 1) for dx in range(-r, r + 1)
              if dy * dy + dx * dx <= eps * eps and (p[0] + dy, p[1] + dx) in s] for p in pts}
    core = {p for p in pts if len(nb[p]) >= min_cells}
    lab, cid = {}, 0
    for p in pts:
        if p in core and p not in lab:
            stack, lab[p] = [p], cid
            while stack:
                q = stack.pop()
                for n in nb[q]:
                    if n in core and n not in lab:
                        lab[n] = cid
                        stack.append(n)
            cid += 1
    for p in pts:
        if p not in core:
            c = [lab[n] for n in nb[p] if n in core]
            lab[p] = min(c) if c else -1
    return lab, core


def run(spark, cells, eps=5, min_cells=3, partitions=4):
    df = spark.createDataFrame([(a, b, 1) for a, b in cells], "lat_cell long, lon_cell long, count long")
    df = df.repartition(partitions)
    rows = dbscan_cells(df, eps, min_cells).collect()
    return {(r.lat_cell, r.lon_cell): r.cluster_id for r in rows}, {(r.lat_cell, r.lon_cell) for r in rows if r.is_core}


def test_random_cells_match_brute_force(spark):
    rnd = random.Random(7)
    cells = set()
    for _ in range(12):
        cy, cx = rnd.randint(128000, 131000), rnd.randint(774000, 778000)
        for _ in range(rnd.randint(5, 60)):
            cells.add((cy + rnd.randint(-12, 12), cx + rnd.randint(-12, 12)))
    for _ in range(40):
        cells.add((rnd.randint(128000, 131000), rnd.randint(774000, 778000)))
    got, got_core = run(spark, cells)
    exp, exp_core = brute_force(cells, 5, 3)
    assert got == exp
    assert got_core == exp_core


def test_partitioning_does_not_change_labels(spark):
    rnd = random.Random(11)
    cells = {(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(500)}
    a, _ = run(spark, cells, partitions=1)
    b, _ = run(spark, cells, partitions=7)
    assert a == b


def test_isolated_cell_is_noise_whatever_its_count(spark):
    df = spark.createDataFrame([(100, 100, 10000)], "lat_cell long, lon_cell long, count long")
    assert dbscan_cells(df).first().cluster_id == -1


def test_only_middle_cell_is_core(spark):
    got, core = run(spark, [(0, 0), (3, 4), (6, 8)])
    assert set(got.values()) == {0}
    assert core == {(3, 4)}


def test_border_takes_lowest_cluster(spark):
    cells = [(0, c) for c in (0, 1, 2, 3, 7, 11, 12, 13, 14, 40)]
    got, _ = run(spark, cells, eps=4, min_cells=4)
    assert [got[(0, c)] for c in (0, 1, 2, 3, 7)] == [0] * 5
    assert [got[(0, c)] for c in (11, 12, 13, 14)] == [1] * 4
    assert got[(0, 40)] == -1
    exp, _ = brute_force(cells, 4, 4)
    assert got == exp


def test_long_line_converges_to_one_cluster(spark):
    got, _ = run(spark, [(0, c) for c in range(1000)])
    assert set(got.values()) == {0}


def test_empty_input(spark):
    df = spark.createDataFrame([], "lat_cell long, lon_cell long, count long")
    assert dbscan_cells(df).count() == 0


def test_round_limit_fails_loudly(spark):
    df = spark.createDataFrame([(0, c, 1) for c in range(300)], "lat_cell long, lon_cell long, count long")
    with pytest.raises(RoundLimitError):
        dbscan_cells(df, max_rounds=1).collect()


def test_several_settings_in_one_job(spark):
    rnd = random.Random(3)
    cells = {(rnd.randint(0, 50), rnd.randint(0, 50)) for _ in range(400)}
    grid = [(3, 3), (5, 10), (7, 5), (5, 3), (3, 6)]
    df = spark.createDataFrame([(a, b, 1) for a, b in cells], "lat_cell long, lon_cell long, count long")
    rows = dbscan_settings(df, grid).collect()
    for i, (eps, m) in enumerate(grid):
        got = {(r.lat_cell, r.lon_cell): r.cluster_id for r in rows if r.setting == i}
        assert got == brute_force(cells, eps, m)[0]


def test_clusters_across_tile_borders(spark):
    rnd = random.Random(5)
    cells = {(y * TILE_CELLS + rnd.randint(-20, 20), x * TILE_CELLS + rnd.randint(-20, 20)) for y in (-1, 0, 2) for x in (0, 1) for _ in range(90)}
    got, core = run(spark, cells)
    assert (got, core) == brute_force(cells, 5, 3)


def test_crowded_cells_list_no_pairs_of_neighbours(spark):
    cells = spark.createDataFrame([(y, x) for y in range(60) for x in range(60)], "lat_cell long, lon_cell long")
    near = near_blocks(cells, [(5, 3)]).selectExpr("is_core", "size(blocks) as n").collect()
    assert sum(r.is_core is not None for r in near) == 3600
    assert sum(r.n for r in near) < 3 * 3600  # each cell has up to 81 neighbours


def test_no_part_of_the_graph_is_sent_through_the_driver(spark, monkeypatch):
    plans, write = [], dbscan.write_work

    def planned(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(dbscan, "write_work", planned)
    monkeypatch.setattr(dbscan, "materialize", lambda df, name: planned(df, name)[0])
    dbscan_cells(spark.createDataFrame([(i, 0) for i in range(40)], "lat_cell long, lon_cell long"))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)
