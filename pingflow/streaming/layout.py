"""Where a pipeline keeps its tables and checkpoints: one root directory per pipeline."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._p("tables", "bronze_pings")

    @property
    def silver(self) -> str:
        return self._p("tables", "silver_pings")

    @property
    def quarantine(self) -> str:
        return self._p("tables", "silver_pings_quarantine")

    @property
    def gold(self) -> str:
        return self._p("tables", "gold_truck_current_position")

    @property
    def dimension(self) -> str:
        return self._p("tables", "truck_details")

    @property
    def exports_ledger(self) -> str:
        """Register exports already applied to the dimension, with their merge counts."""
        return self._p("tables", "truck_details_exports")

    @property
    def withdrawn(self) -> str:
        """Landed files taken back (see ``streaming.corrections``)."""
        return self._p("tables", "withdrawn_files")

    @property
    def repaired(self) -> str:
        """Quarantined lines that a parsing fix made valid."""
        return self._p("tables", "repaired_pings")

    @property
    def promoted(self) -> str:
        """Undeclared ping fields that became columns of silver and gold."""
        return self._p("tables", "promoted_fields")

    @property
    def metrics(self) -> str:
        """Per-stream, per-batch progress rows (see ``streaming.metrics``)."""
        return self._p("tables", "stream_metrics")

    def checkpoint(self, stream: str, generation: str = "") -> str:
        return self._p("checkpoints", f"{stream}{generation}")

    @property
    def lock(self) -> str:
        return self._p("_locks")
