"""The quality report: run the three checks, replace the stored findings, count them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from marketframe.operators.quality import FINDING_COLUMNS, findings_summary, quality_findings
from marketframe.plans.store import Workspace

FINDINGS_TABLE = "data_quality"
COUNTS_TABLE = "data_quality_counts"


def run_quality_report(
    ws: Workspace,
    bars: DataFrame,
    benchmark: str,
    threshold: float,
    run_time: _dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Replaces the workspace's findings with this run's and counts them per check.

    Returns the stored findings and the stored count per check. Reruns never accumulate
    findings: the table is overwritten as a whole.
    """
    findings = quality_findings(bars, benchmark, threshold, run_time).select(*FINDING_COLUMNS)
    stored = ws.write(FINDINGS_TABLE, findings, mode="overwrite")
    return stored, ws.write(COUNTS_TABLE, findings_summary(stored))
