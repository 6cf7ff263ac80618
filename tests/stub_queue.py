"""A queue client stand-in for tests: messages and acknowledgements live in
JSON files of a folder, so Python workers in separate processes share them.
All messages here are made up for the tests."""

from __future__ import annotations

import json
import os


class StubQueue:
    def __init__(self, options: dict):
        self.dir = options["stub_dir"]
        self.landing = options.get("landing", self.dir)
        self.pending_path = os.path.join(self.dir, "pending.json")
        self.log = os.path.join(self.dir, "log.jsonl")
        self.auto_ack = options.get("ack") == "auto"
        self.unacknowledged = []

    def _load(self):
        with open(self.pending_path, encoding="utf-8") as handle:
            return json.load(handle)

    def pending(self) -> int:
        return len(self._load())

    def get(self):
        items = self._load()
        if not items:
            return None
        item = items.pop(0)
        with open(self.pending_path, "w", encoding="utf-8") as handle:
            json.dump(items, handle)
        self._note({"event": "get", "tag": item["tag"]})
        if not self.auto_ack:
            self.unacknowledged.append(item)
        return item["tag"], item["body"].encode("utf-8"), item.get("redelivered", False), item.get("correlation_id")

    def ack(self, tag, multiple=False):
        landed = [name for _, _, names in os.walk(self.landing) for name in names if name.endswith(".jsonl") and name != "log.jsonl"]
        self.unacknowledged = [item for item in self.unacknowledged if item["tag"] > tag]
        self._note({"event": "ack", "tag": tag, "multiple": multiple, "landed_files": len(landed)})

    def publish(self, body: bytes):
        self._note({"event": "publish", "body": body.decode("utf-8")})

    def close(self):
        """A closed connection gives its unacknowledged messages back to the queue."""
        if self.unacknowledged:
            items = [item | {"redelivered": True} for item in self.unacknowledged] + self._load()
            with open(self.pending_path, "w", encoding="utf-8") as handle:
                json.dump(items, handle)

    def _note(self, entry):
        with open(self.log, "a", encoding="utf-8") as handle:
            handle.write(json.dumps(entry) + "\n")


def client(options: dict):
    return StubQueue(options)


def seed(folder: str, bodies: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "pending.json"), "w", encoding="utf-8") as handle:
        json.dump([{"tag": i + 1, "body": b} for i, b in enumerate(bodies)], handle)


def events(folder: str) -> list[dict]:
    path = os.path.join(folder, "log.jsonl")
    if not os.path.exists(path):
        return []
    with open(path, encoding="utf-8") as handle:
        return [json.loads(line) for line in handle]
