"""A stand-in for a message broker: a data source that takes each batch of messages once."""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage


@dataclass
class Sent(WriterCommitMessage):
    draft: str


class FolderBroker(DataSource):
    """Options: ``topic``, a folder, and ``batch``, the name under which a batch is known."""

    @classmethod
    def name(cls):
        return "folder_broker"

    def schema(self):
        return self.options["columns"]

    def writer(self, schema, overwrite):
        return _Writer(self.options)

    def reader(self, schema):
        return _Reader(self.options["topic"])


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.topic, self.batch = options["topic"], options["batch"]

    def write(self, rows):
        os.makedirs(self.topic, exist_ok=True)
        draft = f"{self.topic}/.{uuid.uuid4().hex}"
        with open(draft, "w") as out:
            out.writelines(json.dumps(row.asDict()) + "\n" for row in rows)
        return Sent(draft)

    def commit(self, messages):
        # A batch that is known already was sent before its sender was stopped.
        if os.path.exists(f"{self.topic}/{self.batch}"):
            return
        lines = "".join(open(m.draft).read() for m in messages if m)
        with open(f"{self.topic}/{self.batch}", "w") as out:
            out.write(lines)

    def abort(self, messages):
        pass


class _Reader(DataSourceReader):
    def __init__(self, topic):
        self.topic = topic

    def partitions(self):
        return [InputPartition(name) for name in sorted(os.listdir(self.topic)) if not name.startswith(".")]

    def read(self, partition):
        with open(f"{self.topic}/{partition.value}") as lines:
            for line in lines:
                yield tuple(json.loads(line).values())
