"""Run a SQL script as a job: statement by statement, with a run log.

A script is plain Spark SQL, statements separated by ``;``.  Named
parameter markers (``:name``) are bound from ``args``; table names and
locations can be bound too, through ``IDENTIFIER(:name)`` and
``LOCATION :name``.  Each statement is logged when it starts and when it
succeeds or fails; the first failure stops the script and is raised again
after it has been logged, so a failed step fails the job.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LOG = logging.getLogger("harbor.sqljob")

LOG_SCHEMA = ("job string, statement_no int, statement string, status string, "
              "error string, started_at timestamp, finished_at timestamp")


class SqlJobError(RuntimeError):
    """A statement of a SQL job failed; ``records`` holds the run log so far."""

    def __init__(self, job: str, statement_no: int, records: list[tuple]):
        super().__init__(f"SQL job {job!r} failed at statement {statement_no}")
        self.job = job
        self.statement_no = statement_no
        self.records = records


@dataclass
class SqlJobRun:
    """Outcome of a script: its run log and the result of a final query, if any."""

    job: str
    records: list[tuple] = field(default_factory=list)
    result: DataFrame | None = None

    def log_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.records, LOG_SCHEMA)


_TOKEN = re.compile(
    r"--[^\n]*"            # line comment
    r"|/\*.*?\*/"          # block comment
    r"|'(?:[^'\\]|\\.)*'"  # string literal
    r'|"(?:[^"\\]|\\.)*"'  # quoted name or string
    r"|`[^`]*`"            # back-quoted name
    r"|;"
    r"|[^;'\"`/-]+|[/-]",
    re.DOTALL)


def split_statements(script: str) -> list[str]:
    """The statements of a script, comments dropped, ``;`` inside quotes kept."""
    statements, current = [], []
    for m in _TOKEN.finditer(script):
        tok = m.group(0)
        if tok.startswith("--") or tok.startswith("/*"):
            continue
        if tok == ";":
            statements.append("".join(current))
            current = []
        else:
            current.append(tok)
    statements.append("".join(current))
    return [s.strip() for s in statements if s.strip()]


def _bound(statement: str, args: dict | None) -> dict | None:
    if not args:
        return None
    used = {k: v for k, v in args.items() if re.search(rf":{re.escape(k)}\b", statement)}
    return used or None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_sql_script(spark: SparkSession, script: str, job: str,
                   args: dict | None = None) -> SqlJobRun:
    """Run every statement of ``script`` in order.

    DDL and DML statements run when they are issued.  A statement that is
    a query stays a lazy DataFrame; the last one is returned as the result
    of the run.  Raises :class:`SqlJobError` on the first failing statement.
    """
    statements = split_statements(script)
    run = SqlJobRun(job)
    LOG.info("[%s] start: %d statements", job, len(statements))
    for no, stmt in enumerate(statements, start=1):
        started = _now()
        LOG.info("[%s] statement %d started", job, no)
        try:
            df = spark.sql(stmt, args=_bound(stmt, args))
        except Exception as exc:
            run.records.append((job, no, stmt, "failed", str(exc).splitlines()[0] if str(exc)
                                else type(exc).__name__, started, _now()))
            LOG.error("[%s] statement %d failed: %s", job, no, exc)
            raise SqlJobError(job, no, run.records) from exc
        run.records.append((job, no, stmt, "succeeded", None, started, _now()))
        LOG.info("[%s] statement %d succeeded", job, no)
        if _is_query(stmt):
            run.result = df
    LOG.info("[%s] completed successfully", job)
    return run


def _is_query(statement: str) -> bool:
    head = statement.lstrip("( \n\t").split(None, 1)[0].upper() if statement.strip() else ""
    return head in {"SELECT", "WITH", "FROM", "VALUES", "TABLE"}
