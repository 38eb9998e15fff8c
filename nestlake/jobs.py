"""Registry of jobs by name. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from nestlake import (
    careers,
    maintenance,
    models,
    plans,
    quality,
    reports,
    reshaping,
    revisions,
    streaming,
    warehouse,
)

Job = Callable[..., DataFrame]

PACKAGES = (
    plans,
    warehouse,
    revisions,
    quality,
    reshaping,
    maintenance,
    reports,
    careers,
    models,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
