"""Run the stages of a job in order, skipping completed stages on restart."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from lakegauge.sources import files
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.store import Store
from lakegauge.sources.tables import project_key

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Earlier stages' results are stored; later stages did not run."""

    def __init__(self, stage: str, project: str, day: date) -> None:
        super().__init__(f"stage {stage} failed for project {project} on {day}")
        self.stage = stage


class StagedJob:
    """A job for one project and date. Resumes the latest attempt unless ``again`` is set."""

    def __init__(
        self, store: Store, job: str, day: date, project: str, again: bool
    ) -> None:
        self._spark = store.spark
        self._day = day
        self._project = project
        run_dir = f"{store.root}/_runs/{job}/{day}/{project_key(project)}"
        attempts = [
            int(name) for name in files.children(store.spark, run_dir) if name.isdigit()
        ]
        self.folder = f"{run_dir}/{max(attempts, default=0) + (again or not attempts)}"
        files.make_folder(store.spark, self.folder)

    def run(self, stage: str, stage_fn: Callable[[], object]) -> None:
        """Run a stage and write its success marker, unless this attempt already completed it."""
        if files.exists(self._spark, f"{self.folder}/{stage}"):
            log.info("%s of %s on %s is already done", stage, self._project, self._day)
            return
        try:
            with scratch_scope(self._spark):
                stage_fn()
        except Exception as error:
            raise StageFailed(stage, self._project, self._day) from error
        files.touch(self._spark, f"{self.folder}/{stage}")
        log.info("%s of %s on %s is done", stage, self._project, self._day)
