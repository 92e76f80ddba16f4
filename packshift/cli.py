"""Command line: run the transfer job in test (dry-run) or production mode.

    packshift --tables /data/erp [--date_from 2026-02-26] [--date_to ...]
              [--prod | --test] [--runs-table] [--store /shared/transfer-job]
              [--endpoint https://erp.example/api] [--login-user NAME] [--rehearse]

Test mode is the default and writes nothing; ``--prod`` wins when both modes
are given. Without ``--runs-table`` one run is made from the arguments (the
day from ``--date_from``, else yesterday in the warehouse's zone, and the
route from ``--from-whs``/``--to-whs``); with it, every row of the
``transfer_runs`` table is a run. Each run's mode and dates are logged before
it starts, with a warning when its date is unusable and yesterday takes its
place. ``--date_to`` is only logged; as in the daily job, it never narrows the run.

With ``--login-user``, each start that has something to send logs in first. The
password comes from the environment variable that ``--login-password-env`` names,
so it stands in no command line and no log.
"""

from __future__ import annotations

import argparse
import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from packshift.plans.job import choose_mode, run_job
from packshift.plans.runs import run_start_report
from packshift.policy import Policy
from packshift.session import build_session, ensure_shared_dir
from packshift.sinks.delivery import AcceptingReceiver, HttpReceiver, Login
from packshift.sources.tables import load_runs, load_sync_state, load_tables
from packshift.schemas import TRANSFER_RUNS


log = logging.getLogger("packshift")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="packshift", description="Goods-receipt transfer job")
    parser.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--prod", action="store_true", help="create requests and stamp runs")
    parser.add_argument("--test", action="store_true", help="dry run (default)")
    parser.add_argument("--date_from", default=None, help="receipt day, ISO 8601; default yesterday")
    parser.add_argument("--date_to", default=None, help="noted only")
    parser.add_argument("--from-whs", default=Policy().source_whs)
    parser.add_argument("--to-whs", default=Policy().destination_whs)
    parser.add_argument("--runs-table", action="store_true", help="take runs from transfer_runs")
    parser.add_argument("--store", default=None, help="job tables folder; default below spark.checkpoint.dir")
    parser.add_argument("--endpoint", default=None, help="base URL of the transfer-request receiver")
    parser.add_argument(
        "--header", action="append", default=[], metavar="NAME=VALUE", help="header sent with each request, such as a login"
    )
    parser.add_argument("--login-user", default=None, help="log in to the receiver as this user")
    parser.add_argument("--login-company", default="", help="company database to log in to")
    parser.add_argument(
        "--login-password-env", default="PACKSHIFT_PASSWORD", metavar="NAME", help="environment variable with the password"
    )
    parser.add_argument("--take-over", action="store_true", help="finish at once what a killed start had begun")
    parser.add_argument("--rehearse", action="store_true", help="production run with an accepting receiver")
    parser.add_argument("--now", default=None, help="job clock, ISO 8601 UTC; default the current time")
    parser.add_argument("--force", action="store_true", help="send again even for stamped runs")
    return parser.parse_args(argv)


def http_receiver(args: argparse.Namespace) -> HttpReceiver:
    """The receiver at ``--endpoint``, with the login asked for."""
    base, login = args.endpoint.rstrip("/"), None
    if args.login_user:
        password = os.environ.get(args.login_password_env)
        if password is None:
            raise SystemExit(f"--login-user needs the password in {args.login_password_env}")
        login = Login(f"{base}/Login", args.login_user, password, args.login_company)
    headers = tuple((name, value) for name, _, value in (h.partition("=") for h in args.header))
    return HttpReceiver(f"{base}/InventoryTransferRequests", headers, login=login)


def single_run(spark: SparkSession, args: argparse.Namespace, mode: str):
    row = (0, args.date_from, args.date_to, args.from_whs, args.to_whs, mode, None)
    return spark.createDataFrame([row], TRANSFER_RUNS)


def log_start(transfer_runs: DataFrame, now: str, mode: str) -> None:
    """Log what each run was asked for, and warn where its date cannot be used."""
    for run in run_start_report(transfer_runs, now).toLocalIterator():
        log.info("run %s: mode %s, date_from %s, date_to %s", run.run_id, mode, run.date_from, run.date_to)
        if run.date_warning:
            log.warning("run %s: date_from %r is unusable, taking %s", run.run_id, run.date_from, run.receipt_date)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args = parse_args(argv)
    mode = choose_mode(args.prod, args.test)
    now = args.now or datetime.now(timezone.utc).isoformat()
    spark = build_session(app_name="packshift-transfer")
    shared = ensure_shared_dir(spark)
    tables = load_tables(spark, args.tables)
    transfer_runs = load_runs(spark, args.tables) if args.runs_table else single_run(spark, args, mode)
    log_start(transfer_runs, now, mode)
    options = {}
    if mode == "prod":
        if args.endpoint:
            options["receiver"] = http_receiver(args)
        elif args.rehearse:
            options["receiver"] = AcceptingReceiver()
        else:
            raise SystemExit("production mode needs --endpoint (or --rehearse)")
        options["force"] = args.force
        options["take_over"] = args.take_over
    store = ""
    if mode == "prod":
        store = args.store or f"{shared}/transfer-job"
    report = run_job(
        spark, tables, transfer_runs, load_sync_state(spark, args.tables), store, now, mode, Policy(), **options
    )
    print(*report.columns, sep="\t")
    for row in report.orderBy("target_date", "from_whs", "to_whs").toLocalIterator():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
