"""Run context passed to every job, so no operator reads the clock itself."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RunContext:
    """Identity and time of one job run.

    ``run_time`` is the run's start as ``yyyy-MM-dd HH:mm:ss`` UTC text;
    ``zone`` is the business time zone used for local time stamps.
    """

    job_name: str
    run_id: str = "run-1"
    run_time: str = "2025-01-01 00:00:00"
    source_system: str = "mysql"
    country: str = "CN"
    zone: str = "Asia/Shanghai"

    @property
    def data_source(self) -> str:
        return f"{self.source_system}_{self.country}"
