"""The metric jobs started as programs, on the hand-written tables."""

import os
import subprocess
import threading

from fleetstat.plans import jobs
from fleetstat.programs import run_job
from tests import fixtures


def test_faults_give_status_one_and_name_their_cause(spark, scratch, caplog):
    out = os.path.join(scratch, "out")
    assert run_job(jobs.user_transaction_job, [scratch]) == 1
    assert run_job(jobs.user_transaction_job, [os.path.join(scratch, "absent"), out]) == 1
    # A made-up header without two required columns.
    raw = fixtures.write_raw_csv(os.path.join(scratch, "raw"), {
        "rental_transactions": "user_id,rental_start_time,rental_end_time\nu1,,\n", "users": "user_id,first_name,last_name\nu1,,\n"})
    caplog.clear()
    assert run_job(jobs.user_transaction_job, [raw, out]) == 1
    assert "total_amount" in caplog.text and "email" in caplog.text
    assert not os.path.exists(out)
    with open(os.path.join(scratch, "file"), "w", encoding="utf-8") as f:
        f.write("in the way")
    good = fixtures.write_raw_csv(os.path.join(scratch, "good"))
    assert run_job(jobs.user_transaction_job, [good, os.path.join(scratch, "file")]) == 1
