"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskweir.plans import (
    gold,
    ingestion,
    investigation,
    learning,
    live,
    monitoring,
    privacy,
    scoring,
    stored,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingestion,
        scoring,
        privacy,
        gold,
        upkeep,
        stored,
        monitoring,
        investigation,
        live,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
