"""Command line: run the batch report or one named report over a folder.

    python -m marketlens report --input DIR --output DIR [--resume] [--dedup]
    python -m marketlens stage  --input DIR --output DIR
    python -m marketlens publish-jdbc --input DIR --url URL [--driver CLASS]

``--output`` should be shared storage on a cluster. JDBC credentials are
read from the environment variables named by ``--user-env`` and
``--password-env`` (defaults ``MARKETLENS_DB_USER``/``MARKETLENS_DB_PASSWORD``)
and are never printed. The session is released when the job ends.
"""

from __future__ import annotations

import argparse
import os

from marketlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "stage"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--resume", action="store_true", help="keep tables a stopped run committed")
        p.add_argument("--dedup", action="store_true", help="publish the de-duplicated analysis")
    j = sub.add_parser("publish-jdbc")
    j.add_argument("--input", required=True)
    j.add_argument("--url", required=True)
    j.add_argument("--driver")
    j.add_argument("--user-env", default="MARKETLENS_DB_USER")
    j.add_argument("--password-env", default="MARKETLENS_DB_PASSWORD")
    parser.add_argument("--cluster", action="store_true", help="use the large-input session settings")
    args = parser.parse_args(argv)

    spark = build_session("marketlens", cluster=args.cluster)
    try:
        if args.command == "publish-jdbc":
            from marketlens.plans.staging import publish_results_jdbc
            from marketlens.sources.jdbc import JdbcConnection

            conn = JdbcConnection(
                url=args.url,
                driver=args.driver,
                user=os.environ.get(args.user_env),
                password=os.environ.get(args.password_env),
            )
            publish_results_jdbc(spark, args.input, conn).show(truncate=False)
            return
        from marketlens.plans.staging import marketplace_report, row_counts, stage_clean_tables
        from marketlens.sources.store import TableStore

        store = TableStore(spark, args.output)
        if args.command == "stage":
            versions = stage_clean_tables(spark, args.input, store, reuse=args.resume)
        else:
            versions = marketplace_report(spark, args.input, store, reuse=args.resume, distinct=args.dedup)
        row_counts(spark, versions).show(truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
