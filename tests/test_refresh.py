"""The refresh by batches against jobs over all tickets at once."""

import pytest

from trafficlens.plans import jobs, refresh, trends
from trafficlens.session import materialize


def test_refresh_equals_a_full_build(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    state = refresh.last_month_refresh(spark, root)
    rows = lambda df, *columns: sorted(map(str, df.select(*columns).collect()))
    cells = ("lat_cell", "lon_cell", "count", "cluster_id")
    assert rows(state["cells"], *cells) == rows(jobs.dbscan_cells(spark, root), *cells)
    full = jobs.top_hotspots_by_volume(spark, root)
    assert rows(state["top"], *full.columns) == rows(full, *full.columns)
    hourly = jobs.build_hourly_trends(spark, root)
    assert rows(state["hourly"], *hourly.columns) == rows(hourly, *hourly.columns)
    got = refresh.incremental_hotspot_refresh(spark, root).collect()
    assert len(got) == full.count() == len({r.cluster_id for r in got})


def test_shared_core_cells_show_splits_mergers_and_lone_clusters(spark):
    cells = lambda groups: spark.createDataFrame([(i, i, c, True) for c, members in groups.items() for i in members] + [(900, 1, 0, False)],
                                                 "lat_cell long, lon_cell long, cluster_id long, is_core boolean")
    old = cells({0: range(10), 1: range(20, 24), 2: range(30, 33), 3: range(60, 62)})
    new = cells({0: range(4), 1: [*range(4, 10), 20, 21], 2: [22, 23], 3: range(40, 43)})
    got = {(r.old_cluster_id, r.new_cluster_id): (r.shared_core_cells, r.same_hotspot) for r in refresh.shared_core_cells(old, new).collect()}
    assert got == {(0, 0): (4, False), (0, 1): (6, True), (1, 1): (2, False), (1, 2): (2, False), (2, None): (0, False), (3, None): (0, False), (None, 3): (0, False)}


def test_a_batch_counts_once(spark, data_dir, tmp_path):
    tickets = spark.read.parquet(f"{data_dir}/sf0.001/violations.parquet").limit(300)
    for _ in range(2):
        refresh.add_tickets(tickets, str(tmp_path), "a")
    once = refresh.refreshed_cells(spark, str(tmp_path)).agg({"count": "sum"}).first()[0]
    refresh.add_tickets(tickets, str(tmp_path), "b")
    assert refresh.refreshed_cells(spark, str(tmp_path)).agg({"count": "sum"}).first()[0] == 2 * once > 0


def cells(spark, rows):
    return spark.createDataFrame(rows, "lat_cell long, lon_cell long, cluster_id long, is_core boolean")


def test_identity_map_keeps_mutual_best_and_numbers_the_rest(spark):
    prev = cells(spark, [(0, 0, 0, True), (0, 1, 0, True), (5, 5, 1, True), (9, 9, 2, True)])
    # cluster 0 of the new run overlaps old 0; new 1 overlaps old 1 and old 2 merge into it
    cur = cells(spark, [(0, 0, 0, True), (0, 1, 0, True), (5, 5, 1, True), (9, 9, 1, True), (7, 7, 1, False),
                        (20, 20, 2, True), (30, 30, -1, False)])
    got = {r.cluster_id: (r.stable_id, r.kept_id) for r in refresh.identity_map(prev, cur).collect()}
    assert got == {0: (0, True), 1: (1, True), 2: (3, False)}


def test_clusters_are_compared_without_sending_them_through_the_driver(spark, monkeypatch):
    plans, write = [], refresh.materialize

    def planned(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(refresh, "materialize", planned)
    some = cells(spark, [(0, 0, 0, True), (5, 5, 1, True)])
    plans.append(refresh.shared_core_cells(some, some)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_cells_of_hotspots_meet_hourly_counts_without_the_driver(spark):
    hours = spark.createDataFrame([(0, 0, None, 8, 3)], refresh.HOURS)
    top = spark.createDataFrame([(0, 12.9, 77.5)], "cluster_id long, center_lat double, center_lon double")
    written = [materialize(df, "made-up") for df in (hours, cells(spark, [(0, 0, 0, True)]), top)]  # of files Spark knows the size
    plan = trends.hourly_of_cells(*written)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" in plan  # only the few hotspots are sent to all
