import sys

from fleetstat.plans.jobs import vehicle_location_job
from fleetstat.programs import run_job

if __name__ == "__main__":
    sys.exit(run_job(vehicle_location_job, sys.argv[1:]))
