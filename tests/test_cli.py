"""The batch and streaming command lines."""

from __future__ import annotations

import os

from contrail.plans import __main__ as batch_cli
from contrail.streaming import __main__ as stream_cli
from contrail.streaming.jobs import USE_CASES


def test_batch_cli_writes_a_job_result(spark, small, scratch, capsys):
    batch_cli.main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "airline_on_time_report" in listed and "delay_forecast" in listed
    out = os.path.join(scratch, "on_time")
    batch_cli.main(["--job", "airline_on_time_report", "--tables", small, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(small, "flight_events.parquet")).select("airline_code").distinct().count()


def test_stream_cli_runs_a_use_case_to_the_end(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    assert "airline_delays_table" in USE_CASES
    stream_cli.main(["--use-case", "airline_delays_table", "--source", small, "--output", out,
                     "--checkpoint", ckpt, "--available-now"])
    assert os.path.isdir(os.path.join(out, "airline_delays_table", "batches"))
