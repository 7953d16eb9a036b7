"""Registry of all named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from areashift.plans.areas import queries as areas
from areashift.plans.census import queries as census
from areashift.plans.files import queries as files
from areashift.plans.models import queries as models
from areashift.plans.quality import queries as quality
from areashift.plans.scoring import queries as scoring
from areashift.plans.statistics import queries as statistics

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (files, census, areas, models, scoring, quality, statistics)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
