"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from gridorders.streaming.interruptions import DailyImpact, InterruptionBursts
from gridorders.streaming.notes import EnrichedNotes, RepeatedDescriptions
from gridorders.streaming.orders import FirstResponses, LatestOrders

STREAMS = {
    "latest_orders": LatestOrders,
    "first_responses": FirstResponses,
    "enriched_notes": EnrichedNotes,
    "repeated_descriptions": RepeatedDescriptions,
    "daily_impact": DailyImpact,
    "interruption_bursts": InterruptionBursts,
}

_PACKAGES = ("plans", "quality", "analytics", "learning")


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public functions whose first two parameters are `spark` and `sources`."""
    jobs = {}
    for package in (import_module(f"gridorders.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "sources"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
