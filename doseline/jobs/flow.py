"""End-to-end pipeline from delivered files to marts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from doseline.deliveries.file_log import FileLog
from doseline.jobs.ingest import ingest_folder
from doseline.jobs.landing import land_files
from doseline.jobs.refresh import rebuild_models
from doseline.lake.catalog import Lake
from doseline.plans.models import FACTS
from doseline.sources.feed_reader import ERROR

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutcome:
    stage: str
    succeeded: bool
    detail: str


class FlowFailed(RuntimeError):
    """Raised when a stage fails. ``outcomes`` lists the stages that ran, ending with the failed one."""

    def __init__(self, outcomes: list[StageOutcome]):
        super().__init__(f"Stage {outcomes[-1].stage} failed: {outcomes[-1].detail}")
        self.outcomes = outcomes


def run_flow(
    inbox: str, archive: str, lake: Lake, strict: bool = False
) -> list[StageOutcome]:
    """Land the inbox files, bootstrap the lake, ingest the full archive and rebuild the models.

    Returns the outcome of each stage. A failed stage aborts the flow so that no mart is built from a partial load.
    """

    def land() -> str:
        return f"{land_files(lake.spark, inbox, archive, FileLog.of(lake)).count()} files moved to the archive"

    def bootstrap() -> str:
        return f"{len(lake.bootstrap())} tables ready"

    def ingest() -> str:
        report = ingest_folder(lake, archive)
        file_count, failed_count, record_count = report.selectExpr(
            "count(*)",
            f"count_if(status = '{ERROR}')",
            "coalesce(sum(record_count), 0)",
        ).first()
        return f"{record_count} records from {file_count} files, {failed_count} of them unreadable"

    def build() -> str:
        rebuild_models(lake, strict)
        return f"{lake[FACTS].count()} events in the fact table"

    return _run_stages([land, bootstrap, ingest, build])


def _run_stages(stages: list[Callable[[], str]]) -> list[StageOutcome]:
    outcomes = []
    for stage in stages:
        try:
            outcomes.append(StageOutcome(stage.__name__, True, stage()))
        except Exception as error:
            raise FlowFailed(
                [*outcomes, StageOutcome(stage.__name__, False, str(error))]
            ) from error
        _log.info("%s: %s", outcomes[-1].stage, outcomes[-1].detail)
    return outcomes
