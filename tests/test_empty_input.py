"""On empty input, a job returns no findings or raises; it never reports a healthy verdict."""

import pytest
from flowsieve.errors import EmptyInputError
from flowsieve.plans import sql

JOBS_REJECTING_EMPTY_INPUT = {
    "scan_web_log",
    "web_threat_report",
    "scan_network_flows",
    "train_flow_classifier",
    "train_then_monitor",
}


@pytest.mark.parametrize("job", sorted(JOBS_REJECTING_EMPTY_INPUT))
def test_job_raises_on_empty_input(run, empty_dir, job):
    with pytest.raises(EmptyInputError):
        run(job, empty_dir)
