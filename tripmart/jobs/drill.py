"""Recovery drill: inject failures after selected steps of a batch run, then restart from persisted state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from tripmart.jobs.batch import BatchJob
from tripmart.jobs.validation import Verdict

# Fail after the quarantine is saved, and while the new serving tables are only partially loaded.
FAILURE_INJECTION_STEPS = ("validated", "loaded dim_vendor")


class InjectedFailure(RuntimeError):
    """Raised by the recovery drill to simulate a failed run."""


def inject_failure_after(job: BatchJob, step: str) -> BatchJob:
    """Return a copy of ``job`` that raises ``InjectedFailure`` after completing ``step``."""

    def on_step(completed_step: str) -> None:
        job.on_step(completed_step)
        if completed_step == step:
            raise InjectedFailure(step)

    return replace(job, on_step=on_step)


def process_with_restarts(
    job: BatchJob,
    batch_id: str,
    trips_folder: str,
    lookups_folder: str | None = None,
    failure_steps: Sequence[str] = FAILURE_INJECTION_STEPS,
) -> Verdict:
    """Run a batch once per step in ``failure_steps``, failing after that step, then run it to completion."""
    for step in failure_steps:
        try:
            inject_failure_after(job, step).process(
                batch_id, trips_folder, lookups_folder
            )
        except InjectedFailure:
            continue
        raise ValueError(f"the run has no step named {step!r}")
    return job.process(batch_id, trips_folder, lookups_folder)
