"""All jobs that need nothing but a session and a folder of input tables, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortwatch.attendance import queries as attendance
from cohortwatch.models import queries as models
from cohortwatch.notes import queries as notes
from cohortwatch.plans import queries as plans
from cohortwatch.roster import queries as roster
from cohortwatch.scores import queries as scores

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, attendance, notes, roster, scores, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
