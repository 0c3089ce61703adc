"""Run the four steps of the monthly pipeline, with support for resuming after an interruption at any point."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from scoreloom.as_of import AsOf
from scoreloom.plans.run_log import PARTIAL, SUCCESS, RunLog
from scoreloom.plans.steps import STEP_NAMES, STEPS, Batch, Step, Tasks
from scoreloom.scoring.reasons import ENGLISH, ReasonLocale
from scoreloom.session import DEFAULT_WORKERS, batch_settings, run_concurrently
from scoreloom.sources.catalog import MissingTableError, Sources
from scoreloom.sources.store import TableStore

logger = logging.getLogger(__name__)

NOTHING_TO_RESUME = "nothing_to_resume"


@dataclass(frozen=True)
class Deadline:
    """The cutoff time, in epoch seconds, after which no new work starts. Running tasks are allowed to finish."""

    at: float
    clock: Callable[[], float] = time.time

    @classmethod
    def in_hours(cls, hours: float) -> Deadline:
        """Create a deadline the given number of hours from now."""
        return cls(time.time() + hours * 3600)

    def has_passed(self) -> bool:
        """Return whether the deadline has been reached."""
        return self.clock() >= self.at


@dataclass(frozen=True)
class RunResult:
    """The result of an invocation that did not raise: 'success', 'partial' or 'nothing_to_resume'."""

    status: str
    run_id: str | None = None

    @property
    def exit_code(self) -> int:
        """The process exit code: 2 if the run needs to be resumed, otherwise 0."""
        return 2 if self.status == PARTIAL else 0


def run_monthly(
    sources: Sources,
    store: TableStore,
    as_of: AsOf | None = None,
    *,
    run_month: int | None = None,
    deadline: Deadline | None = None,
    force_rerun: bool = False,
    resume_only: bool = False,
    wording: ReasonLocale = ENGLISH,
    workers: int = DEFAULT_WORKERS,
) -> RunResult:
    """Score a month, resuming its latest run if that run is unfinished.

    `as_of` defaults to the as-of date of the resumed run, or else to yesterday, and `run_month` to its month.
    `force_rerun` always starts a new run, and `resume_only` does nothing unless a run is unfinished.
    Failures are logged and re-raised.
    """
    if force_rerun and resume_only:
        raise ValueError("force_rerun and resume_only exclude each other")
    run_month = run_month or (as_of or AsOf.yesterday()).base_month
    log = RunLog(store, run_month)
    latest_run = log.runs()[-1] if log.runs() else None
    if latest_run and latest_run["status"] != SUCCESS and not force_rerun:
        run_id = latest_run["run_id"]
        original_as_of = AsOf.parse(latest_run["as_of"])
        if as_of not in (None, original_as_of):
            raise ValueError(
                f"run {run_id} is unfinished as of {original_as_of.day}; resume it or force a rerun"
            )
        as_of = original_as_of
    elif resume_only:
        return RunResult(NOTHING_TO_RESUME)
    else:
        run_id = _generate_run_id(run_month)
        as_of = as_of or AsOf.yesterday()
    executor = _RunExecutor(
        Batch(sources, store, as_of, run_month, run_id, wording), log, deadline, workers
    )
    return RunResult(
        SUCCESS if executor.logged(executor.take_steps) else PARTIAL, run_id
    )


def run_step(
    name: str,
    sources: Sources,
    store: TableStore,
    as_of: AsOf | None = None,
    *,
    run_month: int | None = None,
    tables: Collection[str] | None = None,
    wording: ReasonLocale = ENGLISH,
    workers: int = DEFAULT_WORKERS,
) -> None:
    """Run a single step on the tables stored by the previous step, and log it under its own run ID.

    `as_of` defaults to the as-of date of those tables, or else to yesterday. `tables` restricts the step to a
    subset of its output tables and leaves the others unchanged. Downstream steps are not rerun.
    """
    if name not in STEP_NAMES:
        raise ValueError(
            f"there is no step {name!r}; the steps are {', '.join(STEP_NAMES)}"
        )
    step = STEPS[STEP_NAMES.index(name)]
    run_month = run_month or (as_of or AsOf.yesterday()).base_month
    for table in step.needs:
        store.require(table)
        stored_as_of = built_as_of(store, table, run_month)
        as_of = as_of or stored_as_of
        if stored_as_of is None or stored_as_of != as_of:
            raise MissingTableError(
                f"table '{table}' holds another month or day; run the step that writes it first"
            )
    batch = Batch(
        sources,
        store,
        as_of or AsOf.yesterday(),
        run_month,
        _generate_run_id(run_month),
        wording,
    )
    _RunExecutor(batch, RunLog(store, run_month), None, workers, tables).take_step(step)


def built_as_of(store: TableStore, table: str, run_month: int) -> AsOf | None:
    """Return the as-of date of a stored table, or None if it is missing or belongs to another run month."""
    return (
        RunLog(store, run_month).as_of(store.stamp(table))
        if store.exists(table)
        else None
    )


def _generate_run_id(run_month: int) -> str:
    return f"{run_month}-{uuid4().hex[:12]}"


@dataclass(frozen=True)
class _RunExecutor:
    """Executes one attempt at a run. Methods that do work return True if it completed and False if it stopped early."""

    batch: Batch
    log: RunLog
    deadline: Deadline | None
    workers: int
    tables: Collection[str] | None = None

    def logged(self, action: Callable[[], bool], *place: str) -> bool:
        """Call `action` and record its status in the log entry for the run, or for the step and task in `place`."""
        run_id = self.batch.run_id
        self.log.begin(run_id, *place, as_of=self.batch.as_of.day.isoformat())
        try:
            status = SUCCESS if action() else PARTIAL
        except Exception as error:
            self.log.fail(run_id, *place, error=error)
            raise
        self.log.end(run_id, *place, status=status)
        logger.info("%s: %s", " / ".join((run_id, *place)), status)
        return status == SUCCESS

    def take_steps(self) -> bool:
        """Resume from the first unfinished step, or from an earlier one if its inputs are missing or overwritten."""
        start_index = next(
            (i for i, step in enumerate(STEPS) if not self._succeeded(step.name)),
            len(STEPS),
        )
        while start_index < len(STEPS) and not all(
            map(self._is_intact, STEPS[start_index].needs)
        ):
            start_index -= 1
        return all(map(self.take_step, STEPS[start_index:]))

    def take_step(self, step: Step) -> bool:
        """Run a step's pending tasks. Rebuilding a table invalidates everything downstream of it."""
        downstream_steps = STEP_NAMES[STEPS.index(step) + 1 :]
        visited_tasks = set()

        def is_downstream(other_step: str | None, task: str | None) -> bool:
            return other_step in downstream_steps or (
                other_step == step.name and task not in visited_tasks
            )

        def run_group(tasks: Tasks) -> bool:
            visited_tasks.update(tasks)
            pending_tasks = {
                table: task
                for table, task in tasks.items()
                if self._is_due(step, table)
            }
            if pending_tasks:
                self.log.outdate(self.batch.run_id, is_downstream)
            return self._do_tasks(step, pending_tasks)

        with batch_settings(self.batch.store.spark):
            return self._has_time() and self.logged(
                lambda: all(map(run_group, step.tasks(self.batch))), step.name
            )

    def _is_due(self, step: Step, table: str) -> bool:
        is_selected = self.tables is None or table in self.tables
        return is_selected and not (
            self._succeeded(step.name, table) and self._is_intact(table)
        )

    def _do_tasks(self, step: Step, tasks: Tasks) -> bool:
        completed_tables = []

        def write_table(table: str) -> bool:
            tasks[table]()
            completed_tables.append(table)
            return True

        def run_task(table: str) -> None:
            if self._has_time():
                self.logged(partial(write_table, table), step.name, table)

        run_concurrently(
            self.batch.store.spark,
            (partial(run_task, table) for table in tasks),
            self.workers,
        )
        return len(completed_tables) == len(tasks)

    def _has_time(self) -> bool:
        return not (self.deadline and self.deadline.has_passed())

    def _succeeded(self, *place: str) -> bool:
        return self.log.entry(self.batch.run_id, *place).get("status") == SUCCESS

    def _is_intact(self, table: str) -> bool:
        """Return whether the table exists and was last written by this run."""
        store = self.batch.store
        return store.stamp(table) == self.batch.run_id and store.exists(table)
