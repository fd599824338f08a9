"""Registry of all jobs, keyed by name. Each job module registers its jobs on import."""

from lendmark.plans import (
    economy,
    indicators,
    landing,
    learning,
    lending,
    loading,
    quality,
    refresh,
    staging,
)
from lendmark.plans.registry import JOBS
from lendmark.streaming import ingest, live_mart, monitors, upserts

__all__ = [
    "JOBS",
    "economy",
    "indicators",
    "ingest",
    "landing",
    "learning",
    "lending",
    "live_mart",
    "loading",
    "monitors",
    "quality",
    "refresh",
    "staging",
    "upserts",
]
