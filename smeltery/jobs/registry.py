"""Registry of all jobs by name, used by the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from smeltery.jobs import (
    gold,
    landing,
    mastering,
    models,
    quality,
    reports,
    silver,
    streams,
)

_MODULES = (landing, silver, gold, quality, streams, reports, mastering, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
