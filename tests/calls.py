"""A file-backed log of calls to fake services, shared across processes."""

import json
from pathlib import Path


class CallLog:
    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def note(self, call) -> None:
        with self.path.open("a") as log_file:
            log_file.write(json.dumps(call) + "\n")

    def calls(self) -> list:
        return [json.loads(line) for line in self.path.read_text().splitlines()]
