import sys

from fleetstat.plans.jobs import user_transaction_job
from fleetstat.programs import run_job

if __name__ == "__main__":
    sys.exit(run_job(user_transaction_job, sys.argv[1:]))
