"""Query registry that maps names to the public functions of the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from oddsmith.plans import (
    calibration,
    deliveries,
    evaluation,
    features,
    fitting,
    market,
    matches,
    monitors,
    picks,
    quotes,
    reports,
    risk,
    training,
)

MODULES = (
    deliveries,
    matches,
    features,
    training,
    fitting,
    evaluation,
    picks,
    calibration,
    market,
    quotes,
    risk,
    reports,
    monitors,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
