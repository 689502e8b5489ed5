"""Running the quality checks as jobs.

``run_check_suite`` evaluates the five checks (none stops another), appends them
to the check log as one run with a single ``run_at`` and returns the results with
the overall verdict; the caller fails the run when the verdict is false.
``run_integrity_gate`` evaluates the four count-based checks and logs nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticklab.operators import quality
from ticklab.session import shared_dir
from ticklab.sources import warehouse


class ChecksFailed(RuntimeError):
    """Raised after logging when a run is asked to fail on any failed check."""


@dataclass(frozen=True)
class SuiteOutcome:
    passed: bool
    failed_checks: int
    logged: int


def run_check_suite(
    raw: DataFrame,
    trends: DataFrame,
    check_log: str,
    as_of,
    max_age_minutes: int = quality.DEFAULT_MAX_AGE_MINUTES,
    fail_on_failure: bool = False,
) -> tuple[DataFrame, SuiteOutcome]:
    """Evaluate, log and judge the five checks. Returns (logged rows, outcome).

    With ``fail_on_failure`` the run raises ``ChecksFailed`` after logging when any
    check failed, so a scheduler marks it failed.
    """
    results = quality.check_suite(raw, trends, as_of, max_age_minutes)
    # Five rows; checkpointed so the log and the verdict read the same evaluation.
    shared_dir(raw.sparkSession)
    rows = quality.as_log_rows(results, as_of).checkpoint(eager=True)
    logged = warehouse.append(rows, check_log, table="dq_check_results")
    summary = quality.verdict(rows.selectExpr("status = 'pass' AS passed")).first()
    outcome = SuiteOutcome(bool(summary["passed"]), int(summary["failed_checks"]), logged)
    if fail_on_failure and not outcome.passed:
        raise ChecksFailed(f"{outcome.failed_checks} of 5 quality checks failed")
    return rows, outcome


def run_integrity_gate(
    raw: DataFrame, trends: DataFrame, fail_on_failure: bool = False
) -> tuple[DataFrame, bool]:
    """The four gate checks and their AND (nothing is written).

    With ``fail_on_failure`` a failed gate raises ``ChecksFailed``.
    """
    shared_dir(raw.sparkSession)
    gate = quality.integrity_gate(raw, trends).checkpoint(eager=True)
    verdict = quality.verdict(gate).first()
    if fail_on_failure and not verdict["passed"]:
        raise ChecksFailed(f"{verdict['failed_checks']} of 4 integrity checks failed")
    return gate, bool(verdict["passed"])
