"""Fault-injecting warehouse and model test doubles, for testing state after a crash and work repeated on retry."""

import json
from collections.abc import Container
from pathlib import Path

from carehouse.extraction.backends import LiveModel
from carehouse.extraction.calls import CallLimits
from carehouse.sources.warehouse import TableVersion, Warehouse


class CrashingWarehouse(Warehouse):
    """A warehouse that raises an error immediately before or after publishing the given table."""

    def __init__(
        self, warehouse: Warehouse, table: str, after_publishing: bool = False
    ):
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table
        self.after_publishing = after_publishing

    def publish(self, version: TableVersion, **notes) -> None:
        if version.table != self.table or self.after_publishing:
            super().publish(version, **notes)
        if version.table == self.table:
            raise RuntimeError("stopped on cue")


class CountingModel:
    """A fake model that echoes the note as the diagnosis code and logs calls from all processes to a file."""

    def __init__(self, folder: Path):
        self._log, self._seen = folder / "calls", 0
        self._log.touch()

    def backend(
        self, failing: Container[str] = (), name: str = "echo", **limits
    ) -> LiveModel:
        log_path = str(self._log)

        def echo_note(request):
            with open(log_path, "a") as file:
                file.write(json.dumps(request.closure_json) + "\n")
            if request.closure_json in failing:
                raise ConnectionError("the model is down")
            return json.dumps({"cie10_code": request.closure_json})

        return LiveModel(lambda: echo_note, name, CallLimits(**limits))

    def new_calls(self) -> list[str]:
        """Return the notes sent to the model since this method was last called."""
        calls = self._log.read_text().splitlines()[self._seen :]
        self._seen += len(calls)
        return sorted(map(json.loads, calls))
