"""Look up the built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "files",
    "cleaning",
    "suites",
    "gating",
    "quarantine",
    "revenue",
    "loads",
    "profiles",
    "diffs",
    "triage",
    "audits",
    "monitoring",
    "estimates",
    "predictions",
    "streams",
)


def get_topic_jobs(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a topic's jobs (the public functions defined in its module), keyed by name."""
    module = importlib.import_module(f"feedgate.plans.{topic}")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()
    }
