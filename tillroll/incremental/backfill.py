"""Month-end snapshots of the RFM table."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cohorts import lookup_by_cohort
from tillroll.operators.rfm import Timeline
from tillroll.schemas import RFM_COLUMNS
from tillroll.storage.folders import TableFolder

SNAPSHOT_TABLE = "rfm_snapshots"


def build_monthly_timeline(lines: DataFrame) -> Timeline:
    """Build a timeline of raw lines keyed by month-end date, in days since the Unix epoch."""
    return Timeline.of(
        lines, F.unix_date(F.last_day(F.col("invoice_date").cast("date")))
    )


def build_monthly_snapshots(
    timeline: Timeline, month_ends: Sequence[date] = ()
) -> DataFrame:
    """Compute the RFM table as of each `month_end` that has raw lines, optionally restricted to `month_ends`.

    Snapshots are point-in-time: they ignore later lines, so they still count purchases cancelled in a later month.
    """
    requested_periods = {
        (month_end - date(1970, 1, 1)).days for month_end in month_ends
    }
    cutoffs = [
        period
        for period in timeline.periods()
        if period in requested_periods or not requested_periods
    ]
    snapshots = timeline.snapshots(cutoffs)
    cutoff = F.date_from_unix_date(
        lookup_by_cohort(snapshots, dict(enumerate(cutoffs)), "int")
    )
    return snapshots.select(cutoff.alias("month_end"), *RFM_COLUMNS)


def write_monthly_snapshots(
    lines: DataFrame, folder: TableFolder, months: Sequence[str] = ()
) -> DataFrame:
    """Write the snapshots partitioned by `month_end`. If `months` (yyyy-MM) are given, overwrite only those."""
    month_ends = [_month_end(month) for month in months]
    snapshots = build_monthly_snapshots(build_monthly_timeline(lines), month_ends)
    if not month_ends:
        folder.write(SNAPSHOT_TABLE, snapshots, partition_by=["month_end"])
    for day in month_ends:
        # Write directly to the partition path so it is overwritten even if the month no longer has any rows.
        folder.write(
            f"{SNAPSHOT_TABLE}/month_end={day}",
            snapshots.filter(F.col("month_end") == day).drop("month_end"),
        )
    return folder.read(SNAPSHOT_TABLE, snapshots.schema).select(*snapshots.columns)


def _month_end(month: str) -> date:
    first_day = date.fromisoformat(f"{month}-01")
    return first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
