"""Tag titles through a batch service. Requests are sent as files, and answers may arrive out of order or duplicated.

A request's id is a hash of its content, so it is stable across runs and is the only key needed to join an answer to
its title. Each delivery of answers is deduplicated to one row per request before it is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import answer_topics
from topicloom.models.completers import Prompt
from topicloom.operators.entries import distinct_titles
from topicloom.operators.running import with_running_total
from topicloom.operators.skew import salted_join_with_counts
from topicloom.plans.exports import build_request_fields
from topicloom.plans.staged_titles import find_unstaged_titles
from topicloom.plans.tagging import (
    CLEAN_TITLES_JSON,
    DEFAULT_MODEL_NAME,
    is_staged,
    stage_answers,
)
from topicloom.schemas import GENERAL_STAGING, Table
from topicloom.session import checkpoint_and_clean_shuffles
from topicloom.sources.folders import Folder
from topicloom.sources.warehouse import Warehouse

MAX_FILE_BYTES = 100_000_000

BATCH_REQUESTS = Table(
    "batch_requests",
    {
        "feed_title": "string",
        "entry_id": "bigint",
        "request_id": "string",
        "request_file": "string",
        "request_bytes": "bigint",
    },
    "request_id",
    ("batch_id",),
)
BATCH_ANSWERS = Table(
    "batch_answers",
    {
        "request_id": "string",
        "completion_id": "bigint",
        "choices": "array<string>",
        "count": "bigint",
    },
    partitions=("batch_id", "delivery_id"),
)

_ANSWER_LINE_SCHEMA = (
    "request_id string, completion_id bigint, choices array<string>, damage string"
)
_LATEST_ANSWER_SQL = (
    "max(if(size(choices) > 0, struct(completion_id, choices), NULL)) AS answer"
)


@dataclass(frozen=True)
class TaggingBatch:
    """A batch of titles to tag. Every step is idempotent: rerunning it preserves the data already stored."""

    warehouse: Warehouse
    batch_id: str
    model_name: str = DEFAULT_MODEL_NAME
    prompt: Prompt = Prompt()
    max_file_bytes: int = MAX_FILE_BYTES

    @property
    def request_files(self) -> Folder:
        return self._folder / "requests"

    def files_to_resend(self, delivery_id: str) -> Folder:
        """Return the folder of requests that were still failed or missing after a delivery."""
        return self._folder / "resend" / delivery_id

    def quarantine(self, delivery_id: str) -> Folder:
        """Return a delivery's quarantine folder: each corrupt or unmatched ``line`` with its ``reason``."""
        return self.warehouse.quarantine("batch_answers", self._run_id(delivery_id))

    def submit(self, entries: DataFrame) -> None:
        """Write one request per distinct cleaned title to ``request_files``, and record which file contains it."""
        self.warehouse.create(BATCH_REQUESTS)
        if not self.warehouse.holds(BATCH_REQUESTS, batch_id=self.batch_id):
            requests = checkpoint_and_clean_shuffles(
                self._with_lines(distinct_titles(entries, cleaned=True))
            )
            manifest = self._write_files(requests, self.request_files)
            self.warehouse.append(
                BATCH_REQUESTS,
                requests.join(manifest, "request_id"),
                batch_id=self.batch_id,
            )

    def reconcile(self, answers_path: str, delivery_id: str) -> DataFrame:
        """Read JSON Lines of ``request_id``, ``completion_id`` and ``choices``, and return the batch's ``outcomes``.

        Answered titles are appended to general staging only if not yet staged for this model, so reprocessing the same
        answers under any delivery id adds nothing. Staged titles are never updated, even by a later delivery.
        """
        self.warehouse.create(GENERAL_STAGING, BATCH_REQUESTS, BATCH_ANSWERS)
        if not self.warehouse.holds(BATCH_REQUESTS, batch_id=self.batch_id):
            raise ValueError(f"Batch {self.batch_id} hasn't been submitted.")
        self._take_delivery(answers_path, delivery_id)
        outcomes = checkpoint_and_clean_shuffles(self.outcomes())
        run_id = self._run_id(delivery_id)
        if not is_staged(self.warehouse, run_id):
            unstaged = checkpoint_and_clean_shuffles(
                find_unstaged_titles(self.warehouse, outcomes, self.model_name)
            )
            answers = unstaged.withColumnRenamed("outcome", "error")
            stage_answers(
                self.warehouse, answers, self.model_name, run_id, CLEAN_TITLES_JSON
            )
        unanswered = self._with_lines(
            outcomes.filter("choices IS NULL").select("feed_title")
        )
        self._write_files(unanswered, self.files_to_resend(delivery_id))
        return outcomes

    def outcomes(self) -> DataFrame:
        """Return each request with its ``outcome`` across all deliveries: ``answered``, ``failed`` or ``missing``.

        A request is ``missing`` if no line was received for it. ``choices`` and ``free_topics`` come from the line
        with the highest ``completion_id`` among those with at least one choice.
        """
        requests = self.warehouse.read(BATCH_REQUESTS, batch_id=self.batch_id)
        answers = self.warehouse.read(BATCH_ANSWERS, batch_id=self.batch_id)
        latest = answers.groupBy("request_id").agg(F.expr(_LATEST_ANSWER_SQL))
        classified = latest.selectExpr(
            "request_id",
            "if(answer IS NULL, 'failed', 'answered') AS outcome",
            "answer.*",
        )
        rows = (
            requests.drop("batch_id")
            .join(classified, "request_id", "left")
            .fillna({"outcome": "missing"})
        )
        return rows.withColumn(
            "free_topics", F.when(F.isnotnull("choices"), answer_topics("choices"))
        )

    def _take_delivery(self, answers_path: str, delivery_id: str) -> None:
        partition = {"batch_id": self.batch_id, "delivery_id": delivery_id}
        parsed = F.from_json(
            "value", _ANSWER_LINE_SCHEMA, {"columnNameOfCorruptRecord": "damage"}
        )
        raw_lines = self.warehouse.spark.read.text(
            answers_path, recursiveFileLookup=True
        ).filter("trim(value) != ''")
        lines = raw_lines.select(
            F.col("value").alias("line"), F.inline(F.array(parsed))
        )
        valid = lines.filter("damage IS NULL AND request_id IS NOT NULL")
        deduplicated = valid.groupBy("request_id").agg(
            F.expr(_LATEST_ANSWER_SQL), F.count("*").alias("count")
        )
        self.warehouse.append(
            BATCH_ANSWERS, deduplicated.select("*", "answer.*"), **partition
        )

        requests = self.warehouse.read(BATCH_REQUESTS, batch_id=self.batch_id)
        unmatched_answers = self.warehouse.read(BATCH_ANSWERS, **partition).join(
            requests, "request_id", "left_anti"
        )
        unmatched_lines = salted_join_with_counts(
            valid,
            unmatched_answers.select("request_id", "count"),
            "request_id",
            "left_semi",
            ["line"],
        )
        corrupt = lines.filter("damage IS NOT NULL OR request_id IS NULL").selectExpr(
            "line", "'damaged' AS reason"
        )
        self.quarantine(delivery_id).set_aside(
            corrupt.union(unmatched_lines.selectExpr("line", "'unknown request'"))
        )

    def _with_lines(self, titles: DataFrame) -> DataFrame:
        fields = [
            value.alias(name)
            for name, value in build_request_fields("feed_title", self.prompt).items()
        ]
        titles_with_id = titles.withColumn(
            "request_id", F.sha2(F.to_json(F.struct(*fields)), 256)
        )
        return titles_with_id.withColumn(
            "line", F.to_json(F.struct("request_id", *fields))
        )

    def _write_files(self, requests: DataFrame, folder: Folder) -> DataFrame:
        """Write the ``line`` values unless already published. Read back each ``request_id`` with its file and size."""
        if folder.current() is None:
            packed = pack_lines(requests.select("line"), self.max_file_bytes)
            folder.publish(
                packed.repartition("file"),
                "text",
                "file",
                compression="none",
                maxRecordsPerFile="0",
            )
        return folder.read(
            "line string", "text", recursiveFileLookup="true"
        ).selectExpr(
            "get_json_object(line, '$.request_id') AS request_id",
            "substring_index(_metadata.file_path, '/', -2) AS request_file",
            "octet_length(line) + 1L AS request_bytes",
        )

    @property
    def _folder(self) -> Folder:
        return self.warehouse.folder / "batches" / self.batch_id

    def _run_id(self, delivery_id: str) -> str:
        return f"{self.batch_id}.{delivery_id}"


def pack_lines(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each distinct ``line`` to a ``file``. Only single-line files can exceed ``max_bytes``, newlines included.

    A line larger than half the limit gets its own file. The rest are bucketed by cumulative byte offset, with a stride
    that leaves room for the longest of them. No task needs another task's lines, and all files but one are at least
    half full on average.
    """
    sized = lines.withColumn("size", F.expr("octet_length(line) + 1L"))
    large_lines = sized.filter(f"2 * size > {max_bytes}")
    small_lines = sized.filter(f"2 * size <= {max_bytes}")
    stride = max_bytes - small_lines.selectExpr("ifnull(max(size), 0)").first()[0]
    packed = with_running_total(small_lines, "size", ["line"]).selectExpr(
        "line", f"string(before DIV {stride}) AS file"
    )
    return packed.union(
        large_lines.selectExpr("line", "concat('single-', sha2(line, 256))")
    )
