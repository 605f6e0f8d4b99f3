"""Log warnings about input records that a job had to skip."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fundtide.storage import new_temp_path

log = logging.getLogger("fundtide")

MAX_LOGGED = 10_000


def log_warnings(findings: DataFrame, message: str) -> None:
    """Log `message` once per row, filling its %s placeholders with the row's values.

    At most `MAX_LOGGED` rows are logged. If there are more, all rows are also written to Parquet.
    """
    rows = findings.orderBy(*findings.columns).take(MAX_LOGGED + 1)
    for row in rows[:MAX_LOGGED]:
        log.warning(message, *row)
    if len(rows) > MAX_LOGGED:
        path = new_temp_path(findings.sparkSession, "warnings")
        findings.write.parquet(path)
        log.warning("There are more such cases. All of them are listed in %s", path)
