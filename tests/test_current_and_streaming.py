"""The current-observation merge and the streaming jobs.

The feed is split into files in arrival order and streamed one file per
micro-batch, with a stop and restart half-way; every final table must
equal the batch report over the whole feed.
"""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from climetrics import reports
from climetrics.plans import current
from climetrics.sources.tables import read_observations
from climetrics.streaming import jobs, sources
from climetrics.streaming.tables import read_table
from sql_oracle import rows_match


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(a, b):
    ra, rb = _sorted_rows(a), _sorted_rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert rows_match(x, y), (x, y)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_observations(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def arrival_files(spark, feed, tmp_path_factory):
    """The feed as 6 Parquet files of equal row counts, in ingested_at order."""
    folder = tmp_path_factory.mktemp("arrivals")
    # Arrival windows by row number; the window over the small test feed is fine here.
    ordered = feed.withColumn("_part", F.ntile(6).over(Window.orderBy("ingested_at")))
    paths = []
    for i in range(1, 7):
        out = folder / f"write{i:02d}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(out))
        (part,) = [p for p in os.listdir(out) if p.endswith(".parquet")]
        paths.append(str(out / part))
    return paths


def _stream(spark, folder):
    return sources.observation_stream(spark, folder, max_files_per_trigger=1)


def test_merging_loads_in_any_order_or_twice_gives_the_same_table(spark, feed, tmp_path):
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=1)
    expected = current.current_observations(feed)
    forward, backward = str(tmp_path / "forward"), str(tmp_path / "backward")
    for i, part in enumerate(parts):
        assert current.merge_load(spark, forward, part, f"load-{i}")
    for i, part in reversed(list(enumerate(parts))):
        assert current.merge_load(spark, backward, part, f"load-{i}")
    assert not current.merge_load(spark, forward, parts[0], "load-0")
    _same(current.read_current_table(spark, forward), expected)
    _same(current.read_current_table(spark, backward), expected)


def test_merging_a_load_reads_it_once(spark, tmp_path):
    from helpers import obs_row, observations, ts

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    def row(site, day, arrived, **measures):
        return obs_row(site, day, ts(arrived), **measures)

    first = [row(1, "1/1/2020", "2020-01-02", rain_sum=1.0), row(None, "1/1/2020", "2020-01-02"), row(2, "1/2/2020", "2020-02-02")]
    correction = row(1, "1/1/2020", "2020-01-05", rain_sum=float("nan"))
    second = [correction, correction, row(None, "1/1/2020", "2020-01-04", rain_sum=3.0), row(1, None, "2020-01-06")]
    table = str(tmp_path / "table")
    for i, rows in enumerate([first, second]):
        load = observations(spark, rows)
        before = read.value
        assert current.merge_load(spark, table, load.mapInPandas(counted, load.schema), f"load-{i}")
        assert read.value - before == len(rows)
    got = current.read_current_table(spark, table).select("location_id", F.month("record_date"), "rain_sum", "versions")
    assert _sorted_rows(got) == [(1, 1, None, 3), (2, 2, None, 1), (None, 1, 3.0, 2)]


def _run_in_two_starts(start, spark, files, tmp, **kwargs):
    """Streams the first half of the files, stops, then resumes when the rest arrive."""
    staging = os.path.join(tmp, "landing")
    os.makedirs(staging)
    checkpoint = os.path.join(tmp, "checkpoint")
    for i, path in enumerate(files[:3]):
        shutil.copy(path, os.path.join(staging, f"batch{i:02d}.parquet"))
    sources.run_available(start(_stream(spark, staging), checkpoint_dir=checkpoint, **kwargs))
    for i, path in enumerate(files[3:], start=3):
        shutil.copy(path, os.path.join(staging, f"batch{i:02d}.parquet"))
    sources.run_available(start(_stream(spark, staging), checkpoint_dir=checkpoint, **kwargs))
    # A third start finds nothing new and changes nothing.
    sources.run_available(start(_stream(spark, staging), checkpoint_dir=checkpoint, **kwargs))


def test_streaming_current_observations_survives_restart(spark, feed, arrival_files, tmp_path):
    table = str(tmp_path / "table")
    _run_in_two_starts(jobs.start_current_observations, spark, arrival_files, str(tmp_path), table_dir=table)
    _same(current.read_current_table(spark, table), current.current_observations(feed))


def test_streaming_monthly_summary_survives_restart(spark, data_root, arrival_files, tmp_path):
    table = str(tmp_path / "table")
    _run_in_two_starts(jobs.start_monthly_climate_summary, spark, arrival_files, str(tmp_path), table_dir=table)
    batch = reports.streaming_monthly_climate_summary(spark, os.path.join(data_root, "sf0.01"))
    _same(jobs.read_monthly_climate_summary(spark, table), batch)


def test_streaming_lateness_totals_and_single_emission(spark, data_root, arrival_files, tmp_path):
    table, emitted = str(tmp_path / "table"), str(tmp_path / "emitted")
    _run_in_two_starts(
        jobs.start_monthly_totals_with_lateness,
        spark,
        arrival_files,
        str(tmp_path),
        allowance_days=7,
        table_dir=table,
        emitted_dir=emitted,
    )
    final = jobs.read_monthly_totals_with_lateness(spark, table)
    _same(final, reports.streaming_monthly_totals_with_lateness(spark, os.path.join(data_root, "sf0.01")))
    out = spark.read.parquet(emitted)
    assert out.count() == out.select("location_id", "year", "month").distinct().count() > 0
    # Emitted months never hold more on-time rows than the final table.
    joined = out.alias("e").join(final.alias("f"), ["location_id", "year", "month"])
    assert joined.where(F.col("e.on_time_rows") > F.col("f.on_time_rows")).count() == 0


def test_streaming_alerts_emit_each_site_day_once(spark, data_root, arrival_files, tmp_path):
    table = str(tmp_path / "table")
    _run_in_two_starts(
        jobs.start_extreme_weather_alerts,
        spark,
        arrival_files,
        str(tmp_path),
        precipitation_above=30.0,
        gust_above=50.0,
        table_dir=table,
    )
    alerts = jobs.read_alerts(spark, table)
    assert alerts.count() == alerts.select("location_id", "record_date").distinct().count()
    _same(alerts, reports.streaming_extreme_weather_alerts(spark, os.path.join(data_root, "sf0.01")))


def test_streaming_landing_ingest_adds_nothing_for_seen_files(spark, data_root, tmp_path):
    lines_path = os.path.join(data_root, "sf0.01", "landing_lines.parquet")
    folder = str(tmp_path / "landing")
    all_lines = spark.read.parquet(lines_path)
    files = [r.file_name for r in all_lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = len(files) // 2
    all_lines.where(F.col("file_name").isin(files[:half])).coalesce(1).write.parquet(f"{folder}/a")
    # The second drop re-sends the first half's files under the same names.
    all_lines.coalesce(1).write.parquet(f"{folder}/b")
    staging = str(tmp_path / "staging")
    os.makedirs(staging)
    for name in ("a", "b"):
        (part,) = [p for p in os.listdir(f"{folder}/{name}") if p.endswith(".parquet")]
        shutil.copy(f"{folder}/{name}/{part}", f"{staging}/{name}.parquet")
    table, quarantine, checkpoint = (str(tmp_path / n) for n in ("table", "quarantine", "checkpoint"))
    stream = sources.landing_line_stream(spark, staging, max_files_per_trigger=1)
    sources.run_available(jobs.start_landing_ingest(stream, table, quarantine, checkpoint))
    got = spark.read.parquet(table).drop("year")
    expected = reports.ingest_landing_files(spark, os.path.join(data_root, "sf0.01"))
    _same(got.select(*expected.columns), expected)
    rejects = spark.read.parquet(quarantine).select("file_name", "line_no", "kind", "reason")
    _same(rejects, reports.landing_rejects(spark, os.path.join(data_root, "sf0.01")))


def test_lateness_job_emits_a_month_once_after_its_allowance(spark, tmp_path):
    from helpers import observations, obs_row, ts

    # Made-up arrivals in three drops: January on time, then February (which
    # moves the arrival clock past January's close), then a late January row.
    drops = [
        [obs_row(1, "10/1/2020", ts("2020-01-11"), precipitation_sum=2.0), obs_row(1, "12/1/2020", ts("2020-01-13"), precipitation_sum=3.0)],
        [obs_row(1, "15/2/2020", ts("2020-02-20"), precipitation_sum=1.0)],
        [obs_row(1, "20/1/2020", ts("2020-03-01"), precipitation_sum=50.0)],
    ]
    staging, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    table, emitted = str(tmp_path / "table"), str(tmp_path / "emitted")
    os.makedirs(staging)
    snapshots = []
    for i, rows in enumerate(drops):
        out = tmp_path / f"drop{i}"
        observations(spark, rows).coalesce(1).write.parquet(str(out))
        (part,) = [p for p in os.listdir(out) if p.endswith(".parquet")]
        shutil.copy(out / part, os.path.join(staging, f"drop{i}.parquet"))
        query = jobs.start_monthly_totals_with_lateness(
            _stream(spark, staging), 7, table_dir=table, emitted_dir=emitted, checkpoint_dir=checkpoint
        )
        sources.run_available(query)
        out_rows = read_table(spark, emitted)
        snapshots.append(
            []
            if out_rows is None
            else sorted(tuple(r) for r in out_rows.select("month", "on_time_rows", "total_precipitation_mm", "late_rows").collect())
        )
    assert snapshots[0] == []
    assert snapshots[1] == [(1, 2, 5.0, 0)]
    assert snapshots[2] == [(1, 2, 5.0, 0)]
    final = {r.month: (r.on_time_rows, r.total_precipitation_mm, r.late_rows) for r in jobs.read_monthly_totals_with_lateness(spark, table).collect()}
    assert final == {1: (2, 5.0, 1), 2: (1, 1.0, 0)}


def _drop(spark, tmp_path, name, rows):
    """Puts one more file of made-up rows into the folder that ``_stream`` watches."""
    from helpers import observations

    staging = str(tmp_path / "landing")
    os.makedirs(staging, exist_ok=True)
    observations(spark, rows).coalesce(1).write.parquet(str(tmp_path / name))
    (part,) = [p for p in os.listdir(tmp_path / name) if p.endswith(".parquet")]
    shutil.copy(tmp_path / name / part, os.path.join(staging, f"{name}.parquet"))
    return staging


def _files_by_month(table):
    return {str(d.relative_to(table)): len(list(d.glob("*.parquet"))) for d in table.glob("year=*/month=*")}


def test_lateness_job_writes_each_month_as_one_file(spark, tmp_path):
    from helpers import obs_row, ts

    rows = [obs_row(site, f"10/{month}/2020", ts("2020-06-01"), precipitation_sum=1.0) for site in range(40) for month in (1, 2, 3)]
    jobs_dirs = {"table_dir": str(tmp_path / "table"), "emitted_dir": str(tmp_path / "emitted")}
    stream = _stream(spark, _drop(spark, tmp_path, "drop0", rows))
    sources.run_available(
        jobs.start_monthly_totals_with_lateness(stream, 7, checkpoint_dir=str(tmp_path / "checkpoint"), **jobs_dirs)
    )
    assert _files_by_month(tmp_path / "table") == {f"year=2020/month={m}": 1 for m in (1, 2, 3)}
    assert len(list((tmp_path / "emitted").glob("year=*/*.parquet"))) <= 3
    assert spark.read.parquet(jobs_dirs["emitted_dir"]).count() == 120


def test_monthly_summary_aggregates_a_later_batch_once_and_keeps_one_file_per_month(spark, tmp_path):
    from helpers import obs_row, ts

    def rows(day, sites):
        return [
            obs_row(site, f"{day}/{month}/2020", ts("2020-06-01"), temperature_2m_mean=20.0, precipitation_hours=float(day))
            for site in sites
            for month in (1, 2, 3)
        ]

    table = str(tmp_path / "table")
    unusable = [
        obs_row(1, None, temperature_2m_mean=1.0, precipitation_hours=1.0),
        obs_row(1, "9/1/2020", temperature_2m_mean=float("nan"), precipitation_hours=1.0),
    ]
    for i, drop in enumerate([rows(1, range(40)), rows(2, range(20, 60)) + rows(2, [59]) + unusable]):
        stream = _stream(spark, _drop(spark, tmp_path, f"drop{i}", drop))
        query = jobs.start_monthly_climate_summary(stream, table, str(tmp_path / "checkpoint"))
        sources.run_available(query)
        # 40 sites with three months each; aggregating the batch again would update them again.
        assert sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress) == 120
        assert _files_by_month(tmp_path / "table") == {f"year=2020/month={m}": 1 for m in (1, 2, 3)}
    got = {(r.location_id, r.month): (r.row_count, r.total_precipitation_hours) for r in jobs.read_monthly_climate_summary(spark, table).collect()}
    expected = {site: (1, 1.0) if site < 20 else (2, 3.0) if site < 40 else (1, 2.0) for site in range(59)} | {59: (2, 4.0)}
    assert got == {(site, month): v for site, v in expected.items() for month in (1, 2, 3)}


def test_lateness_job_emits_months_without_a_site_once_and_counts_repeated_rows(spark, tmp_path):
    from helpers import obs_row, ts

    january = obs_row(None, "10/1/2020", ts("2020-01-11"), precipitation_sum=2.0)
    drops = [
        [january, january, obs_row(1, "10/1/2020", ts("2020-01-11"), precipitation_sum=float("nan"))],
        [obs_row(1, "1/3/2020", ts("2020-03-02"), precipitation_sum=1.0), obs_row(1, None, ts("2020-03-02"))],
        [obs_row(None, "11/1/2020", ts("2020-03-03"), precipitation_sum=9.0), obs_row(1, "5/1/2020", ts("2020-03-03"))],
    ]
    emitted = str(tmp_path / "emitted")
    seen = []
    for i, rows in enumerate(drops):
        stream = _stream(spark, _drop(spark, tmp_path, f"drop{i}", rows))
        query = jobs.start_monthly_totals_with_lateness(
            stream, 7, table_dir=str(tmp_path / "table"), emitted_dir=emitted, checkpoint_dir=str(tmp_path / "checkpoint")
        )
        sources.run_available(query)
        # Each changed month of a site is updated once, however often the job uses the batch.
        assert sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress) == (2, 1, 2)[i]
        out = read_table(spark, emitted)
        seen.append([] if out is None else _sorted_rows(out.select("location_id", "month", "on_time_rows", "total_precipitation_mm", "late_rows")))
    closed = [(1, 1, 1, None, 0), (None, 1, 2, 4.0, 0)]
    assert seen == [[], closed, closed]


def test_repeating_a_merge_after_a_lost_log_changes_nothing(spark, feed, tmp_path):
    parts = feed.randomSplit([0.5, 0.5], seed=3)
    table = str(tmp_path / "table")
    current.merge_load(spark, table, parts[0], "load-a")
    current.merge_load(spark, table, parts[1], "load-b")
    before = _sorted_rows(current.read_current_table(spark, table))
    # Lose the load log, as if the process had stopped right after the data rewrite.
    shutil.rmtree(os.path.join(table, current.LOAD_LOG))
    assert current.merge_load(spark, table, parts[1], "load-b")
    after = _sorted_rows(current.read_current_table(spark, table))
    assert len(before) == len(after)
    for x, y in zip(before, after):
        assert rows_match(x, y), (x, y)


def test_landing_copies_within_one_batch_count_once(spark, data_root, tmp_path):
    lines_path = os.path.join(data_root, "sf0.001", "landing_lines.parquet")
    staging = str(tmp_path / "staging")
    os.makedirs(staging)
    shutil.copy(lines_path, os.path.join(staging, "a.parquet"))
    shutil.copy(lines_path, os.path.join(staging, "b.parquet"))
    table, quarantine, checkpoint = (str(tmp_path / n) for n in ("table", "quarantine", "checkpoint"))
    stream = sources.landing_line_stream(spark, staging)
    sources.run_available(jobs.start_landing_ingest(stream, table, quarantine, checkpoint))
    got = spark.read.parquet(table)
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert got.count() == reports.ingest_landing_files(spark, os.path.join(data_root, "sf0.001")).count()
