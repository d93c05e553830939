"""Command-line entry point: ``python -m climetrics <job> [arguments]``.

Jobs:

* ``report NAME DATA_DIR OUTPUT`` - any report of ``climetrics.reports``,
  written as Parquet to OUTPUT (overwriting);
* ``monthly-summary OBS SITES OUTPUT [--csv]`` - tab-separated monthly summary;
* ``report-lines OBS SITES OUTPUT`` - the monthly text report lines;
* ``wettest-month OBS OUTPUT`` - the one ``year,MM<TAB>total`` line;
* ``clean OBS OUTPUT REJECTS`` - typed feed by year and its quarantine;
* ``rankings OBS SITES OUTPUT_DIR`` - ranking and seasonal CSV reports;
* ``dashboard OBS SITES OUTPUT`` - dashboard extract by year;
* ``ingest LANDING OBS_OUT SITES_OUT QUARANTINE_OUT`` - landing-file ingest;
* ``import-csv CSV_PATH OUTPUT`` - CSV files of any layout as Parquet, types inferred;
* ``train OBS SITES OUTPUT_DIR`` - ET0 models, metrics and predictions.
"""

from __future__ import annotations

import argparse

from climetrics import jobs, reports
from climetrics.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="climetrics")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("output")
    p = sub.add_parser("monthly-summary")
    p.add_argument("observations")
    p.add_argument("sites")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true", help="inputs are CSV files with a header")
    p = sub.add_parser("report-lines")
    p.add_argument("observations")
    p.add_argument("sites")
    p.add_argument("output")
    p = sub.add_parser("wettest-month")
    p.add_argument("observations")
    p.add_argument("output")
    p = sub.add_parser("clean")
    p.add_argument("observations")
    p.add_argument("output")
    p.add_argument("rejects")
    p = sub.add_parser("rankings")
    p.add_argument("observations")
    p.add_argument("sites")
    p.add_argument("output_dir")
    p = sub.add_parser("dashboard")
    p.add_argument("observations")
    p.add_argument("sites")
    p.add_argument("output")
    p = sub.add_parser("ingest")
    p.add_argument("landing_lines")
    p.add_argument("observations_out")
    p.add_argument("sites_out")
    p.add_argument("quarantine_out")
    p = sub.add_parser("import-csv")
    p.add_argument("csv_path")
    p.add_argument("output")
    p = sub.add_parser("train")
    p.add_argument("observations")
    p.add_argument("sites")
    p.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = build_session("climetrics-" + args.job)
    if args.job == "report":
        getattr(reports, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    elif args.job == "monthly-summary":
        jobs.monthly_climate_summary_job(spark, args.observations, args.sites, args.output, "csv" if args.csv else "parquet")
    elif args.job == "report-lines":
        jobs.monthly_climate_report_job(spark, args.observations, args.sites, args.output)
    elif args.job == "wettest-month":
        jobs.wettest_month_job(spark, args.observations, args.output)
    elif args.job == "clean":
        jobs.clean_observations_job(spark, args.observations, args.output, args.rejects)
    elif args.job == "rankings":
        jobs.ranking_reports_job(spark, args.observations, args.sites, args.output_dir)
    elif args.job == "dashboard":
        jobs.dashboard_extract_job(spark, args.observations, args.sites, args.output)
    elif args.job == "ingest":
        jobs.ingest_landing_job(spark, args.landing_lines, args.observations_out, args.sites_out, args.quarantine_out)
    elif args.job == "import-csv":
        jobs.import_csv_job(spark, args.csv_path, args.output)
    elif args.job == "train":
        jobs.low_et0_prediction_job(spark, args.observations, args.sites, args.output_dir)


if __name__ == "__main__":
    main()
