"""Registry of plans by name, used by the CLI and by checks that cover every plan."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tapeline.plans import (
    alerts,
    analytics,
    candles,
    dashboard,
    loads,
    predictions,
    quality,
    streams,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        candles,
        dashboard,
        alerts,
        analytics,
        predictions,
        quality,
        loads,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or ``None`` if it has none.

    Approximate and model-based plans may not have one.
    """
    return getattr(import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None)
