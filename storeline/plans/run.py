"""Command line: ``python -m storeline.plans.run JOB STORE_ROOT OUT``.

Runs one job on demand (the reports start a session, read the stored
tables and write JSON lines).  ``ingest-store-requests`` and
``ingest-auth-requests`` land a log under OUT, appending new seqs on rerun.
"""

from __future__ import annotations

import argparse

from storeline.plans.jobs import JOBS, ingest_log_job
from storeline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS) + ["ingest-store-requests", "ingest-auth-requests"])
    parser.add_argument("store_root")
    parser.add_argument("out")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"storeline-{args.job}", shuffle_partitions=args.shuffle_partitions)
    if args.job.startswith("ingest-"):
        table = "store_requests" if args.job == "ingest-store-requests" else "auth_requests"
        ingest_log_job(spark, args.store_root, table, args.out)
    else:
        JOBS[args.job](spark, args.store_root, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
