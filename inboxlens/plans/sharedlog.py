"""A message log that several jobs may change at the same time.

The log is a folder of Parquet files and a numbered list of changes. A change names the files
it adds and those it replaces, and counts only once its number is published, which one job alone
can do. A job that finds its number taken works its change out again on top of the other one.
Readers see all published changes whole. Files are never changed, so a reader of an earlier
state can finish; files of changes that came too late stay unused.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.phones import bare_short_code
from inboxlens.operators.marking import mark_read_replay
from inboxlens.operators.outbox import outgoing_rows, send_outcomes
from inboxlens.sources import schemas

# What the log's files hold: its rows, the requests whose sends are recorded, and the marks applied.
KINDS = {"rows": schemas.MESSAGES, "sends": "request_id long", "marks": schemas.MARK_REQUESTS}
CHANGES = "number long, kind string, file string, added boolean"


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``, whole or not at all; false if it is there already."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if store.getUri().getScheme() == "file":  # there, a rename would replace the other file
        try:
            os.link(*(place.toUri().getPath() for place in (draft, target)))
            made = True
        except FileExistsError:
            made = False
        store.delete(draft, False)
        return made
    made = store.rename(draft, target)
    if not made:
        store.delete(draft, False)
    return made


class SharedLog:
    """The log in the folder ``path``, which all jobs must reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def state(self) -> tuple[int, dict[str, list[str]]]:
        """The number of published changes, and the files that make up the log, by kind."""
        files = {kind: {} for kind in KINDS}
        changes = self.spark.read.schema(CHANGES).json(f"{self.path}/changes").collect()
        for change in sorted(changes, key=lambda row: (row.number, row.added)):
            if change.added:
                files[change.kind][change.file] = True
            else:
                del files[change.kind][change.file]
        return max(row.number for row in changes), {kind: list(names) for kind, names in files.items()}

    def read(self, kind: str, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], KINDS[kind])
        return self.spark.read.schema(KINDS[kind]).parquet(*files)

    def messages(self) -> DataFrame:
        """The log as it is now."""
        return self.read("rows", self.state()[1]["rows"])

    def _write(self, kind: str, rows: DataFrame) -> list[tuple[str, str, bool]]:
        folder = f"{self.path}/{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return [(kind, file, True) for file in self.spark.read.schema(KINDS[kind]).parquet(folder).inputFiles()]

    def _publish(self, number: int, changes: Iterable[tuple[str, str, bool]]) -> bool:
        lines = [json.dumps(dict(zip(("number", "kind", "file", "added"), (number, *change)))) for change in changes]
        return publish(self.spark, f"{self.path}/changes/{number:020d}.json", "\n".join(lines))

    def create(self, messages: DataFrame) -> None:
        """Start the log with these rows, ordered by number so that few files hold any one."""
        rows = messages.select(*schemas.MESSAGE_COLUMNS)
        ordered = rows.repartitionByRange("phone_number", "received_at").sortWithinPartitions("phone_number")
        if not self._publish(0, self._write("rows", ordered)):
            raise FileExistsError(f"{self.path} holds a log already")

    def change(self, make: Callable[[dict[str, list[str]]], list[tuple[str, str, bool]]]) -> None:
        """Publish what ``make`` derives from the files of the log; again, if another change came first."""
        while True:
            number, files = self.state()
            changes = make(files)
            if not changes or self._publish(number + 1, changes):
                return

    def record_sends(self, outbox: DataFrame, responses: DataFrame) -> None:
        """Add a row for every accepted send that no job has recorded, at its response time.

        Marks that were applied to the log apply to the new rows too.
        """
        def make(files: dict[str, list[str]]) -> list[tuple[str, str, bool]]:
            sent = (send_outcomes(outbox, responses).where("outcome = 'sent'")
                    .join(self.read("sends", files["sends"]), "request_id", "left_anti"))
            new = self._write("sends", sent.select("request_id"))
            recorded = self.read("sends", [file for _, file, _ in new])
            if recorded.isEmpty():
                return []
            rows = outgoing_rows(sent.join(recorded, "request_id", "left_semi"), F.col("responded_at"))
            return new + self._write("rows", mark_read_replay(rows, self.read("marks", files["marks"])))

        self.change(make)

    def apply_marks(self, requests: DataFrame) -> None:
        """Apply mark-read requests, each at its own time; only files with unread rows of their numbers change.

        If another change comes first, what was made of files that are still in the log stays; only new files are marked.
        """
        base, seen, hits, made = None, set(), set(), []

        def make(files: dict[str, list[str]]) -> list[tuple[str, str, bool]]:
            nonlocal base, seen, hits, made
            if base != files["marks"] or not hits <= set(files["rows"]):  # other marks came first
                todo = requests.join(self.read("marks", files["marks"]).select("request_id"), "request_id", "left_anti")
                base, seen, hits = files["marks"], set(), set()
                made = self._write("marks", todo.select(*KINDS["marks"].names))
            todo = self.read("marks", [file for kind, file, _ in made if kind == "marks"])
            if todo.isEmpty():
                return []
            fresh = [file for file in files["rows"] if file not in seen]
            held = set()
            if fresh:
                numbers = todo.select(bare_short_code(F.col("phone")).alias("phone_number")).distinct()
                unread = self.read("rows", fresh).where("read_at IS NULL").select(
                    "phone_number", F.col("_metadata.file_path").alias("file"))
                held = {_place(row.file) for row in unread.join(numbers, "phone_number", "left_semi")
                        .select("file").distinct().collect()}
            hit = [file for file in fresh if _place(file) in held]
            if hit:
                marked = mark_read_replay(self.read("rows", hit), todo)
                made += self._write("rows", marked.repartitionByRange(len(hit), "phone_number", "received_at")
                                    .sortWithinPartitions("phone_number"))
            seen |= set(fresh)
            hits |= set(hit)
            return made + [("rows", file, False) for file in hits]

        self.change(make)


def _place(file: str) -> str:
    """A file's address without the marks in which Spark's ways to write it differ."""
    parts = urlsplit(file)
    return f"{parts.scheme}:{parts.netloc}{parts.path}"
