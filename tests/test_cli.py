"""The job registry and the command-line runner."""

import tempfile

from compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from tidemark.__main__ import main
from tidemark.jobs import JOBS
from tidemark.plans import logins


def test_every_job_takes_session_and_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "base_dir"], name


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="tidemark-cli-")
    base = data_dir("sf0.001")
    main(["run", "login_three_fails", "--tables", base, "--out", f"{out}/res"])
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/res")), duck_rows(duck(base), logins.LOGIN_THREE_FAILS_SQL))
