"""Parameters shared by the call-level build and its components."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BuildParams:
    """Window and business rules for building the call-level table.

    start_date/end_date: inclusive call-date window (ISO text).
    target_centers: contact centers whose calls form the target population.
    failure_providers: suppliers whose failed qualification excludes a call.
    silver_threshold: plan points at or above which a non-recommended pitch
        or sale counts as Silver.
    rank_model_name: model output name of the recommendation ranking
        (matched ignoring letter case).
    """

    start_date: str = "2026-02-16"
    end_date: str = "2026-06-28"
    target_centers: tuple[str, ...] = ("Harborview", "Kestrel Point", "Marlow Ridge")
    failure_providers: tuple[str, ...] = ("Halvarden Electric", "Dunmere Energy")
    silver_threshold: float = 25.0
    rank_model_name: str = "agent-assist-product-rank"

    def with_window(self, start_date: str, end_date: str) -> "BuildParams":
        return replace(self, start_date=start_date, end_date=end_date)
