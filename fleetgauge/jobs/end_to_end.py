"""End-to-end pipeline in a single directory: export raw CSV, process it, then load and validate the result."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession

from fleetgauge.functions.columns import named
from fleetgauge.jobs.load import load_and_check
from fleetgauge.jobs.process import ProcessSummary, process_csv
from fleetgauge.schema import RAW_COLUMNS
from fleetgauge.sources.csv_files import write_raw_csv
from fleetgauge.sources.filesystem import exists, read_text, write_text
from fleetgauge.sources.targets import Target

log = logging.getLogger(__name__)

STEPS = ("export", "process", "load")
Result = TypeVar("Result")
# Order-independent fingerprint of the readings. Spark's hash functions skip nulls, so null flags are hashed too.
_FINGERPRINT_FIELDS = ", ".join(f"{name}, {name} IS NULL" for name in RAW_COLUMNS)
_FINGERPRINT_EXPR = f"concat_ws(' ', count(*), sum(hash({_FINGERPRINT_FIELDS})), bit_xor(xxhash64({_FINGERPRINT_FIELDS})))"


class UnfinishedStepError(RuntimeError):
    """Raised when a step is run after an upstream step failed or was interrupted."""


@dataclass(frozen=True)
class StepStatus:
    """State of a step. `status` is idle, running, completed or failed; a killed run leaves it as running."""

    status: str = "idle"
    started_at: str | None = None
    message: str = ""


def read_status(spark: SparkSession, folder: str) -> dict[str, StepStatus]:
    """Read the recorded status of each step from `folder`."""
    statuses = {}
    for step in STEPS:
        try:
            statuses[step] = StepStatus(
                **json.loads(read_text(spark, _status_path(folder, step)))
            )
        except json.JSONDecodeError:
            statuses[step] = StepStatus()
    return statuses


@dataclass(frozen=True)
class EndToEndRun:
    """Runs the three steps together or individually. Rerunning a step resets downstream steps to idle."""

    spark: SparkSession
    folder: str
    target: Target

    @property
    def raw_path(self) -> str:
        return f"{self.folder}/raw"

    @property
    def features_path(self) -> str:
        return f"{self.folder}/features"

    def run(self, readings: DataFrame, resume: bool = True) -> None:
        """Run the steps in order, stopping at the first failure.

        An interrupted or failed run resumes from the first unfinished step if the readings are unchanged.
        If the readings differ, the previous run completed or `resume` is false, all steps are rerun.
        """
        steps = {
            "export": lambda: self.export(readings),
            "process": self.process,
            "load": self.load,
        }
        start_step = self._first_unfinished() if resume else STEPS[0]
        if start_step != STEPS[0] and not self._has_exported(readings):
            start_step = STEPS[0]
        for step in STEPS[STEPS.index(start_step) :]:
            steps[step]()

    def export(self, readings: DataFrame) -> None:
        def write() -> None:
            observation = Observation()
            write_raw_csv(
                readings.observe(observation, *named(identity=_FINGERPRINT_EXPR)),
                self.raw_path,
            )
            write_text(self.spark, self._identity_path, observation.get["identity"])

        self._perform("export", write, f"Wrote {self.raw_path}")

    def process(self) -> ProcessSummary:
        paths = self.raw_path, self.features_path
        return self._perform(
            "process",
            lambda: process_csv(self.spark, *paths),
            f"Wrote {self.features_path}",
        )

    def load(self) -> DataFrame:
        success_message = f"Loaded {self.target.name}; all checks passed"
        return self._perform(
            "load",
            lambda: load_and_check(self.spark, self.features_path, self.target),
            success_message,
        )

    @property
    def _identity_path(self) -> str:
        return f"{self.folder}/status/exported_readings"

    def _has_exported(self, readings: DataFrame) -> bool:
        return (
            read_text(self.spark, self._identity_path)
            == readings.selectExpr(_FINGERPRINT_EXPR).first()[0]
        )

    def _first_unfinished(self) -> str:
        output_paths = {"export": self.raw_path, "process": self.features_path}
        for step, state in read_status(self.spark, self.folder).items():
            if state.status != "completed" or (
                step in output_paths and not exists(self.spark, output_paths[step])
            ):
                return step
        return STEPS[0]

    def _perform(
        self, step: str, step_fn: Callable[[], Result], success_message: str
    ) -> Result:
        step_index = STEPS.index(step)
        statuses = read_status(self.spark, self.folder)
        for upstream in STEPS[:step_index]:
            if statuses[upstream].status in ("running", "failed"):
                raise UnfinishedStepError(
                    f"Cannot {step}: the {upstream} step has not finished"
                )
        for downstream in STEPS[step_index + 1 :]:
            self._record(downstream, StepStatus())

        started_at = datetime.now(timezone.utc).isoformat()
        self._record(step, StepStatus("running", started_at, "Started"))
        try:
            result = step_fn()
        except Exception as error:
            self._record(step, StepStatus("failed", started_at, str(error)))
            raise
        self._record(step, StepStatus("completed", started_at, success_message))
        log.info(success_message)
        return result

    def _record(self, step: str, status: StepStatus) -> None:
        write_text(
            self.spark, _status_path(self.folder, step), json.dumps(asdict(status))
        )


def _status_path(folder: str, step: str) -> str:
    return f"{folder}/status/{step}.json"
