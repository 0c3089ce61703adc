"""Log of a month's runs, persisted alongside its tables so that another process can resume them."""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import UTC, datetime
from traceback import format_exception

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from scoreloom.as_of import AsOf
from scoreloom.functions.literals import create_literal_df
from scoreloom.sources.files import VersionedDocument
from scoreloom.sources.store import TableStore

RUNNING = "running"
SUCCESS = "success"
PARTIAL = "partial"
FAILED = "failed"
OUTDATED = "outdated"

_ENTRY_SCHEMA = """
    run_id string, step string, task string, as_of date, status string, started_at timestamp,
    ended_at timestamp, error string, traceback string
"""


class RunLog:
    """Status log for a run month, with one entry per run, step and task.

    Run-level entries have no step, and step-level entries have no task. Standalone steps have their own run ID
    but no run-level entry. Tasks may report from multiple threads.
    """

    def __init__(self, store: TableStore, run_month: int) -> None:
        self._spark = store.spark
        self._document = VersionedDocument(store.root / f"run_log/{run_month}")
        stored = self._document.read() or {"entries": []}
        self._entries = {
            (entry["run_id"], entry["step"], entry["task"]): entry
            for entry in stored["entries"]
        }
        self._lock = threading.Lock()

    def runs(self) -> list[dict]:
        """Return the run-level entries, oldest first."""
        return [entry for entry in self._entries.values() if entry["step"] is None]

    def entry(
        self, run_id: str, step: str | None = None, task: str | None = None
    ) -> dict:
        """Return the entry for a run, step or task, or an empty dict if it never started."""
        return self._entries.get((run_id, step, task), {})

    def as_of(self, run_id: str | None) -> AsOf | None:
        """Return the as-of date of a run or standalone step, or None if the ID is not in this month's log."""
        as_of_dates = (
            entry["as_of"]
            for entry in self._entries.values()
            if entry["run_id"] == run_id
        )
        return next(map(AsOf.parse, as_of_dates), None)

    def begin(
        self,
        run_id: str,
        step: str | None = None,
        task: str | None = None,
        **fields: str,
    ) -> None:
        """Record the start or restart of a run, step or task."""
        reset_fields = dict.fromkeys(["ended_at", "error", "traceback"])
        self._merge(
            run_id,
            step,
            task,
            status=RUNNING,
            started_at=_now(),
            **reset_fields,
            **fields,
        )

    def end(
        self,
        run_id: str,
        step: str | None = None,
        task: str | None = None,
        *,
        status: str,
    ) -> None:
        """Record the final status and end time of a run, step or task."""
        self._merge(run_id, step, task, status=status, ended_at=_now())

    def fail(
        self,
        run_id: str,
        step: str | None = None,
        task: str | None = None,
        *,
        error: Exception,
    ) -> None:
        """Mark a run, step or task as failed and record the error and traceback."""
        error_fields = {
            "error": f"{type(error).__name__}: {error}",
            "traceback": "".join(format_exception(error)),
        }
        self._merge(run_id, step, task, status=FAILED, ended_at=_now(), **error_fields)

    def outdate(
        self, run_id: str, is_affected: Callable[[str | None, str | None], bool]
    ) -> None:
        """Mark successful steps and tasks matching `is_affected` as outdated so that they are rerun."""
        for (entry_run_id, step, task), entry in list(self._entries.items()):
            if (
                entry_run_id == run_id
                and entry["status"] == SUCCESS
                and is_affected(step, task)
            ):
                self._merge(run_id, step, task, status=OUTDATED)

    def to_frame(self) -> DataFrame:
        """Return all entries with their duration in `seconds`, for reports and dashboards."""
        entries = create_literal_df(
            self._spark, list(self._entries.values()), _ENTRY_SCHEMA
        )
        return entries.withColumn(
            "seconds", (unix_millis("ended_at") - unix_millis("started_at")) / 1000
        )

    def _merge(
        self, run_id: str, step: str | None, task: str | None, **fields: str | None
    ) -> None:
        with self._lock:
            entry = self.entry(run_id, step, task) or {
                "run_id": run_id,
                "step": step,
                "task": task,
            }
            self._entries[run_id, step, task] = entry | fields
            self._document.publish({"entries": list(self._entries.values())})


def _now() -> str:
    return datetime.now(UTC).isoformat()
