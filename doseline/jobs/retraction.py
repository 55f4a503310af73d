"""Roll back an erroneous load from the lake."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doseline.functions.times import day_of, time_literal
from doseline.jobs.refresh import rebuild_models
from doseline.lake.catalog import Lake
from doseline.lake.tables import RAW
from doseline.sources.versioned import VersionedTable


def retract_load(lake: Lake, loaded_at: datetime) -> bool:
    """Move the raw rows with this load time to ``retracted_rows`` and rebuild the models without them.

    Only the load's day in the raw table is rewritten, and it is backed up in a journal until completion. After an
    interruption, the next call first resumes from the journal. Returns False and changes nothing if no load matches.
    """
    if lake.raw_location:
        raise ValueError(
            "The raw table is adopted from elsewhere, so this lake may not rewrite it"
        )
    journal = VersionedTable(
        lake.spark, (lake.folder / "retraction_journal").location, versions_kept=1
    )
    if pending_retraction := journal.version().note.get("retracting"):
        _retract(lake, journal, datetime.fromisoformat(pending_retraction))
    if lake.between(RAW, loaded_at, loaded_at).isEmpty():
        return pending_retraction == loaded_at.isoformat()
    _retract(lake, journal, loaded_at)
    return True


def retracted_rows(lake: Lake) -> VersionedTable:
    """Return the table of raw rows from all retracted loads, partitioned by load date."""
    return VersionedTable(lake.spark, (lake.folder / "retracted_rows").location)


def _retract(lake: Lake, journal: VersionedTable, loaded_at: datetime) -> None:
    load_date = loaded_at.date()
    is_partitioned = lake.filing(RAW) is not None
    day_bounds = datetime.combine(load_date, time.min), datetime.combine(
        load_date, time.max
    )
    affected = lake.between(RAW, *day_bounds) if is_partitioned else lake[RAW]
    journal.replace(
        _merge_loads(affected, journal), {"retracting": loaded_at.isoformat()}
    )

    is_retracted = col("_loaded_at").eqNullSafe(time_literal(loaded_at))
    retracted_table = retracted_rows(lake)
    removed = journal.read().filter(is_retracted)
    remaining = journal.read().filter(~is_retracted)
    days = [load_date.isoformat()]
    retracted_table.replace_days(
        _merge_loads(removed, retracted_table, days), day_of("_loaded_at"), days
    )
    if is_partitioned:
        lake.replace_period(RAW, load_date, remaining)
    else:
        lake.replace(RAW, remaining)
    rebuild_models(lake)
    journal.replace(remaining.limit(0))


def _merge_loads(
    df: DataFrame, table: VersionedTable, days: list[str] | None = None
) -> DataFrame:
    """Union the loads in ``table``, which are already complete, with the loads from ``df`` that it does not contain."""
    if not table.exists():
        return df
    existing = table.read(days)
    return existing.unionByName(
        df.join(existing.select("_loaded_at").distinct(), "_loaded_at", "left_anti")
    )
