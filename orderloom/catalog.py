"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom import (
    analytics,
    layout,
    learning,
    loading,
    plans,
    quality,
    reports,
    streaming,
    synthetic,
)

Job = Callable[..., DataFrame]

PACKAGES = (
    plans,
    reports,
    quality,
    loading,
    layout,
    synthetic,
    analytics,
    streaming,
    learning,
)
JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
