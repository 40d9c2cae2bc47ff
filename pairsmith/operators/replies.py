"""A log of model replies that outlives the worker that asked for them.

Each task writes a line before every call and the reply right after it, before
it makes the next call. Every attempt of a task has a file of its own in its
partition's folder, and reads those of earlier attempts first. A lost worker
therefore repeats the call it was waiting for and no other.

The folder must be on a file system that keeps what was written to a file that
was never closed, as shared disks and HDFS do.
"""

from __future__ import annotations

import json
import sys
import threading
import uuid

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "row bigint, step string, text string, error string, asked boolean"


class ReplyLog:
    """The replies of one partition: those saved by earlier attempts, and a file for new ones."""

    def __init__(self, folder: str, partition: int):
        store, path = fs.FileSystem.from_uri(folder)
        own = f"{path}/{partition}"
        store.create_dir(own)
        self.saved: dict[tuple[int, str], dict] = {}
        self.calls: dict[int, int] = {}
        self.lock = threading.Lock()
        for earlier in store.get_file_info(fs.FileSelector(own)):
            with store.open_input_stream(earlier.path) as lines:
                for line in lines.read().split(b"\n"):
                    try:
                        self.add(json.loads(line))
                    except ValueError:  # the line that a lost worker was writing, or the end
                        continue
        self.file = store.open_output_stream(f"{own}/{uuid.uuid4().hex}.jsonl", buffer_size=0)

    def add(self, line: dict) -> None:
        """Take in one line of a log."""
        if line.get("asked"):
            self.calls[line["row"]] = self.calls.get(line["row"], 0) + 1
        else:
            self.saved[line["row"], line["step"]] = line

    def ask(self, row: int, step: str, answer, request: str) -> dict:
        """The row's saved reply to this step, or a new one: ``text``, or ``error`` if the call raised."""
        if (row, step) in self.saved:
            return self.saved[row, step]
        self._write({"row": row, "step": step, "asked": True})
        self.calls[row] = self.calls.get(row, 0) + 1
        try:
            reply = {"row": row, "step": step, "text": answer(request)}
        except Exception as exc:  # recorded per row, the run goes on
            reply = {"row": row, "step": step, "error": f"{type(exc).__name__}: {exc}"}
        self._write(reply)
        return reply

    def _write(self, line: dict) -> None:
        with self.lock:
            self.file.write(json.dumps(line).encode() + b"\n")
            self.file.flush()

    def close(self) -> None:
        self.file.close()


def read_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """Per row, all ``lines`` that any task wrote below ``folder``; None if there are none yet."""
    try:
        lines = spark.read.schema(LINE).option("recursiveFileLookup", "true").json(folder).filter("row is not null")
    except AnalysisException:
        return None
    return lines.groupBy("row").agg(F.collect_list(F.struct(*lines.columns)).alias("lines"))


# Executors must not need this package installed: ship the log by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
