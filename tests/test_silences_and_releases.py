"""Streams that watch for silent sites and release landed lines, in batches of any order."""

import datetime as dt

from climetrics import schemas
from climetrics.sources.tables import LANDING_FILES_TABLE
from climetrics.streaming import releases, silences, sources
from helpers import lines, obs_row, observations, ts


def test_silences_in_any_order_of_batches(spark, tmp_path):
    start = ts("2020-01-01")
    hours = {1: [0, 168, 337, 400], 2: [0, 1, 700], 3: [650]}
    rows = [obs_row(site, None, start + dt.timedelta(hours=h)) for site, times in hours.items() for h in times]
    feed, out = tmp_path / "feed", str(tmp_path / "out")

    def run(batch):
        observations(spark, batch).write.mode("append").parquet(str(feed))
        query = silences.start_silent_site_alerts(sources.observation_stream(spark, str(feed)), f"{out}/table", f"{out}/alerts", f"{out}/checkpoint")
        sources.run_available(query)
        return {(r["location_id"], (r["last_arrival"] - start.replace(tzinfo=None)).total_seconds() / 3600) for r in spark.read.parquet(f"{out}/alerts").collect()}

    # The third row of site 1 comes last, though it was sent earlier; some rows come twice.
    assert run([rows[0], rows[1], rows[4], rows[5], rows[3]]) == {(1, 168), (2, 1)}
    assert run([rows[7], rows[0]]) == {(1, 168), (2, 1), (1, 400)}
    raised = run([rows[2], rows[6], rows[5]])
    assert raised == {(1, 168), (2, 1), (1, 400)} and spark.read.parquet(f"{out}/alerts").count() == 3
    got = sorted((r["location_id"], r["last_arrival"], r["alert_at"], r["resumed_at"]) for r in silences.read_silences(spark, f"{out}/table").collect())

    def at(h):
        return start.replace(tzinfo=None) + dt.timedelta(hours=h)

    # A gap of exactly a week is no silence.
    assert got == [(1, at(168), at(336), at(337)), (1, at(400), at(568), None), (2, at(1), at(169), at(700))]


def test_lines_wait_for_their_notice(spark, tmp_path):
    landed = {"a.csv": ts("2024-07-01", 5), "b.csv": ts("2024-07-01", 6), "never.csv": ts("2024-07-01", 7)}
    out = str(tmp_path / "out")
    folders = str(tmp_path / "lines"), str(tmp_path / LANDING_FILES_TABLE)
    for folder, schema in zip(folders, (schemas.LANDING_LINES, schemas.LANDING_FILES)):
        spark.createDataFrame([], schema).write.parquet(folder)

    def run(files=None, notices=()):
        if files:
            lines(spark, files).write.mode("append").parquet(folders[0])
        if notices:
            spark.createDataFrame([(n, landed[n]) for n in notices], schemas.LANDING_FILES).write.mode("append").parquet(folders[1])
        query = releases.start_landed_lines(sources.landing_line_stream(spark, folders[0]), sources.landing_notice_stream(spark, folders[1]), f"{out}/tables", f"{out}/checkpoint")
        sources.run_available(query)
        return sorted((r["file_name"], r["line_no"], r["line"]) for r in releases.read_landed_lines(spark, f"{out}/tables").collect())

    assert run({"a.csv": ["x", "", "y\r"], "A.csv": ["other"]}) == []
    first = [("a.csv", 1, "x"), ("a.csv", 2, ""), ("a.csv", 3, "y\r")]
    assert run(notices=["a.csv", "never.csv"]) == first
    assert run({"a.csv": ["x", ""]}, ["b.csv", "a.csv"]) == first
    assert run({"b.csv": ["z"]}) == [*first, ("b.csv", 1, "z")]
    assert {tuple(r) for r in releases.unmatched_files(spark, f"{out}/tables").collect()} == {("A.csv", "notice"), ("never.csv", "lines")}
