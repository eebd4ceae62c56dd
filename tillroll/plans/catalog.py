"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    cleaning,
    customers,
    distributions,
    features,
    full_analysis,
    model_selection,
    quality,
    refresh,
    revenue,
    segment_reports,
    segmentation,
    stability,
    streams,
    workbooks,
)

JOB_MODULES = (
    cleaning,
    quality,
    revenue,
    customers,
    distributions,
    features,
    segmentation,
    model_selection,
    segment_reports,
    stability,
    full_analysis,
    workbooks,
    refresh,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
