"""Tag entry titles with a language model and write the results to general staging.

Model calls are billed and non-deterministic, so every response is persisted before downstream use. Attempts for
permanently failed titles are persisted too, so a restart does not request them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import answer_topics, join_choices
from topicloom.functions.text import html_to_text
from topicloom.models.completers import Completer, EchoCompleter, HttpCompleter, Prompt
from topicloom.operators.completion import (
    ANSWER_COLUMNS,
    INTERRUPTED,
    CallPolicy,
    build_prompt,
    complete_prompts,
    prompt_key,
    get_latest_answers,
)
from topicloom.operators.entries import (
    distinct_titles,
    get_latest_entries,
    filter_by_entries,
)
from topicloom.operators.pacing import MINUTE
from topicloom.schemas import GENERAL_STAGING, TITLE, Table
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.folders import Folder, scratch_folder, write_with_metrics
from topicloom.sources.warehouse import Warehouse

DEFAULT_MODEL_NAME = "OpenAI"

TITLE_ANSWERS = Table(
    "title_answers",
    {
        "feed_title": "string",
        "entry_id": "bigint",
        "model_name": "string",
        "prompt_key": "binary",
        "reserved_tokens": "bigint",
        **ANSWER_COLUMNS,
    },
    partitions=("run_id", "wave"),
)

_RUNS_FOLDER = "tagging_runs"
_LAST_ERROR_SQL = "max_by(error, (isnotnull(error), run_id, wave)) AS error"
_WAVE_AGGREGATES = {
    "given_up": f"count_if(choices IS NULL AND outcome != '{INTERRUPTED}')",
    "interrupted": f"count_if(outcome = '{INTERRUPTED}')",
    "error": f"max(if(outcome = '{INTERRUPTED}', error, NULL))",
    "last_call": "max(array_max(calls.at))",
}


class ServiceUnavailableError(RuntimeError):
    """An outage stopped a run with titles pending. Responses so far are persisted; reuse the run ID to resume."""


@dataclass(frozen=True)
class LanguageModel:
    """A model client with its prompt and call limits.

    A run processes titles in batches (waves) of about ``wave_titles``, each persisted separately. A crash repeats at
    most one wave's calls, and a lost task repeats only its share of them.
    """

    client: Completer
    name: str = DEFAULT_MODEL_NAME
    prompt: Prompt = Prompt()
    policy: CallPolicy = CallPolicy()
    wave_titles: int = 20_000

    def __post_init__(self) -> None:
        if self.wave_titles < 1:
            raise ValueError(f"wave_titles must be at least 1, not {self.wave_titles}.")

    @classmethod
    def hosted(cls, client: HttpCompleter) -> LanguageModel:
        """Configure a hosted model with the client's model name and a concurrency limit independent of cluster size."""
        return cls(client, client.model, policy=CallPolicy(max_concurrent_calls=32))


ECHO_MODEL = LanguageModel(EchoCompleter(), "Echo")


@dataclass(frozen=True)
class RecordedCompletions:
    """Recorded responses to replay instead of calling the model, in the schema of the ``completions`` table."""

    completions: DataFrame
    name: str = DEFAULT_MODEL_NAME


@dataclass(frozen=True)
class TagFormat:
    """Options for stripping title markup before matching and staging, and for parsing responses into lists."""

    clean_titles: bool
    parse_answers: bool


RAW_TITLES_JSON = TagFormat(clean_titles=False, parse_answers=True)
CLEAN_TITLES_JSON = TagFormat(clean_titles=True, parse_answers=True)
CLEAN_TITLES_COMMA_TEXT = TagFormat(clean_titles=True, parse_answers=False)


def tag_titles(
    warehouse: Warehouse,
    entries: DataFrame,
    model: LanguageModel | RecordedCompletions,
    run_id: str,
    form: TagFormat = RAW_TITLES_JSON,
    newest: int | None = None,
) -> DataFrame:
    """Stage free-form topics for each distinct title in all entries, or the ``newest`` N, and return the staged rows.

    Failed and oversized titles go to the run's retry list (see ``read_retry_list``), while an outage raises
    ``ServiceUnavailableError`` with nothing staged. Reusing a ``run_id`` requests only titles that have neither succeeded
    nor permanently failed, and makes no requests once the run is staged. A new ``run_id`` appends again.
    """
    warehouse.create(GENERAL_STAGING)
    if not is_staged(warehouse, run_id):
        selected_entries = get_latest_entries(entries, newest)
        titles = distinct_titles(selected_entries, form.clean_titles)
        if isinstance(model, RecordedCompletions):
            completions = (
                model.completions
                if newest is None
                else filter_by_entries(model.completions, selected_entries)
            )
            answers = titles.join(get_latest_answers(completions), "entry_id", "left")
            answers = checkpoint_and_clean_shuffles(answers).withColumn(
                "error", F.lit("no recorded answer")
            )
        else:
            answers = request_title_completions(warehouse, titles, model, run_id, form)
        stage_answers(warehouse, answers, model.name, run_id, form)
    return warehouse.read(GENERAL_STAGING, run_id=run_id)


def resume_tagging(
    warehouse: Warehouse,
    entries: DataFrame,
    completions: DataFrame,
    model: LanguageModel,
    run_id: str,
) -> DataFrame:
    """Load each cleaned title into general staging once, calling the model only for titles with no stored response.

    Responses are looked up in ``completions``, then in this warehouse's earlier runs on raw or cleaned titles, before
    falling back to the model. Use a new ``run_id`` to retry the titles on a finished run's retry list. Returns
    each title's ``origin``, ``completion_id`` and ``choices``.
    """
    warehouse.create(GENERAL_STAGING, TITLE_ANSWERS)
    model_filter = F.col("model_name") == model.name

    def read_stored_answers() -> DataFrame:
        stored = warehouse.read(TITLE_ANSWERS).filter(model_filter)
        return stored.groupBy("prompt_key").agg(
            F.expr("max(choices) AS asked"), F.expr(_LAST_ERROR_SQL)
        )

    titles = checkpoint_and_clean_shuffles(
        entries.select("entry_id", html_to_text("title").alias("feed_title"))
        .join(get_latest_answers(completions), "entry_id", "left")
        .groupBy("feed_title")
        .agg(
            F.expr("min(entry_id) AS entry_id"),
            F.expr("max(completion_id) AS completion_id"),
            F.expr("max_by(choices, completion_id) AS recorded"),
        )
        .withColumn("prompt_key", prompt_key("feed_title", model.prompt))
    )
    answered = read_stored_answers().filter("asked IS NOT NULL")
    pending = titles.filter("recorded IS NULL").join(
        answered, "prompt_key", "left_anti"
    )
    request_title_completions(warehouse, pending, model, run_id, CLEAN_TITLES_JSON)

    answers = titles.join(read_stored_answers(), "prompt_key", "left").selectExpr(
        "feed_title",
        "entry_id",
        "prompt_key",
        "if(recorded IS NULL, 'asked', 'recorded') AS origin",
        "completion_id",
        "ifnull(recorded, asked) AS choices",
        "error",
    )
    staged_titles = (
        warehouse.read(GENERAL_STAGING)
        .filter(model_filter)
        .select("feed_title")
        .distinct()
    )
    staged_answers = (
        warehouse.read(TITLE_ANSWERS)
        .filter(model_filter)
        .join(staged_titles, "feed_title", "left_semi")
    )
    unstaged = answers.join(staged_titles, "feed_title", "left_anti").join(
        staged_answers, "prompt_key", "left_anti"
    )
    stage_answers(warehouse, unstaged, model.name, run_id, CLEAN_TITLES_JSON)
    return answers.drop("entry_id", "prompt_key", "error")


def request_title_completions(
    warehouse: Warehouse,
    titles: DataFrame,
    model: LanguageModel,
    run_id: str,
    form: TagFormat,
) -> DataFrame:
    """Request a completion for each title with no outcome in this run, and return the run's ``outcomes``.

    Each wave is persisted before its metrics are checked. Raises ``ServiceUnavailableError`` if any task hit an outage.
    """
    warehouse.create(GENERAL_STAGING, TITLE_ANSWERS)
    stored_wave_count = warehouse.recover(TITLE_ANSWERS, run_id=run_id)
    # Once a run is staged, new responses can no longer be added to its partition.
    if warehouse.holds(GENERAL_STAGING, run_id=run_id):
        return outcomes(warehouse, run_id)
    failed_count, clock = 0, model.policy.clock
    if stored_wave_count:
        titles = titles.join(outcomes(warehouse, run_id), "feed_title", "left_anti")
        failed_count = outcomes(warehouse, run_id).filter("choices IS NULL").count()
    cleaned_title = (
        F.col("feed_title") if form.clean_titles else html_to_text("feed_title")
    )
    pending = checkpoint_and_clean_shuffles(
        titles.select("feed_title", "entry_id", cleaned_title.alias("cleaned"))
    )
    if model.policy.limits and _get_run_folder(warehouse, run_id).current():
        # A crashed attempt may have exhausted the current minute's rate limits.
        clock.sleep_until(clock.now() + MINUTE)

    _write_run_status(warehouse, run_id, "started", 0, failed_count)
    for wave_index, wave in enumerate(
        _split_into_waves(pending, model.wave_titles), stored_wave_count
    ):
        partition = {"run_id": run_id, "wave": f"{wave_index:08d}"}
        metrics = warehouse.append_measured(
            TITLE_ANSWERS,
            _request_completions(wave, model),
            partition,
            **_WAVE_AGGREGATES,
        )
        failed_count += metrics["given_up"]
        if model.policy.limits and metrics["last_call"] is not None:
            # Wait out the rate limit window, because tasks in the next wave or run start with their full quota.
            clock.sleep_until(metrics["last_call"] + MINUTE)
        if metrics["interrupted"]:
            _write_run_status(warehouse, run_id, "outage", 0, failed_count)
            raise ServiceUnavailableError(
                f"The model service is down ({metrics['error']}). Start run {run_id} again later."
            )
    _write_run_status(warehouse, run_id, "asked", 0, failed_count)
    return outcomes(warehouse, run_id)


def outcomes(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the stored ``outcome``, ``attempts``, and ``choices`` or ``error`` for each title the run has finished."""
    warehouse.create(TITLE_ANSWERS)
    return warehouse.read(TITLE_ANSWERS, run_id=run_id).filter(
        f"outcome != '{INTERRUPTED}'"
    )


def read_call_log(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return one row per call in a run, with its ``feed_title``, clock time ``at`` and reserved ``tokens``."""
    return warehouse.read(TITLE_ANSWERS, run_id=run_id).selectExpr(
        "feed_title", "inline(calls)"
    )


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return each run's ``status`` history with running counts: ``started``, ``outage``, ``asked`` or ``finished``.

    Oversized titles count as failed. An attempt that started but neither finished nor recorded an outage has crashed.
    """
    schema = "run_id string, noted_at timestamp, status string, staged_titles bigint, given_up_titles bigint"
    return (warehouse.folder / _RUNS_FOLDER).all_records("*", schema)


def _write_run_status(
    warehouse: Warehouse, run_id: str, status: str, staged_count: int, failed_count: int
) -> None:
    record = {
        "run_id": run_id,
        "noted_at": datetime.now(UTC).isoformat(),
        "status": status,
    }
    _get_run_folder(warehouse, run_id).publish_records(
        [{**record, "staged_titles": staged_count, "given_up_titles": failed_count}]
    )


def _get_run_folder(warehouse: Warehouse, run_id: str) -> Folder:
    return warehouse.folder / _RUNS_FOLDER / run_id


def _request_completions(wave: DataFrame, model: LanguageModel) -> DataFrame:
    prompts = wave.withColumn("prompt", build_prompt("cleaned", model.prompt))
    return complete_prompts(
        prompts, model.client, model.prompt, model.policy
    ).withColumns(
        {
            "model_name": F.lit(model.name),
            "prompt_key": prompt_key("cleaned", model.prompt),
        }
    )


def _split_into_waves(rows: DataFrame, wave_size: int) -> Iterator[DataFrame]:
    """Yield waves of about ``wave_size`` rows. Multiple waves are partitioned on disk so each scans only its own rows."""
    num_waves = -(-rows.count() // wave_size)
    if num_waves == 1:
        yield rows
    elif num_waves:
        partitioned = rows.repartition(num_waves).withColumn(
            "wave", F.spark_partition_id()
        )
        folder = Folder(
            rows.sparkSession,
            scratch_folder(rows.sparkSession, "waves").publish(
                partitioned, partition_by="wave"
            ),
        )
        for (name,) in folder.find("wave=*"):
            yield rows.sparkSession.read.schema(rows.schema).parquet(
                (folder / name).path
            )


def stage_answers(
    warehouse: Warehouse,
    answers: DataFrame,
    model_name: str,
    run_id: str,
    form: TagFormat,
) -> None:
    """Append titles with ``choices`` to general staging, and write the rest to the retry list with their ``error``."""
    if form.parse_answers:
        topics = (
            answer_topics("choices")
            if warehouse.typed_lists
            else F.to_json(answer_topics("choices"))
        )
    else:
        topics = (
            F.array(join_choices("choices"))
            if warehouse.typed_lists
            else join_choices("choices")
        )
    staged = answers.filter("choices IS NOT NULL").withColumns(
        {
            "model_name": F.lit(model_name),
            TITLE.labels: topics,
            "created_at": F.current_date(),
        }
    )
    unanswered = answers.filter("choices IS NULL").select(
        "feed_title", "entry_id", "error"
    )
    retry_folder = _get_retry_folder(warehouse, run_id)
    staged_metrics, retry_metrics = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_measured(
            GENERAL_STAGING, staged, {"run_id": run_id}, count="count(*)"
        ),
        lambda: write_with_metrics(
            retry_folder,
            retry_folder.publish_once,
            unanswered.hint("rebalance"),
            count="count(*)",
        ),
    )
    _write_run_status(
        warehouse, run_id, "finished", staged_metrics["count"], retry_metrics["count"]
    )


def is_staged(warehouse: Warehouse, run_id: str) -> bool:
    """Return whether a run has written its staged rows, retry list and counts."""
    if not warehouse.holds(GENERAL_STAGING, run_id=run_id):
        return False
    run_folder = _get_run_folder(warehouse, run_id)
    return (
        run_folder.current() is not None
        and run_folder.records()[0]["status"] == "finished"
    )


def read_retry_list(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the titles that a run failed to stage, with their ``entry_id`` and ``error``."""
    return _get_retry_folder(warehouse, run_id).read(
        "feed_title string, entry_id bigint, error string"
    )


def _get_retry_folder(warehouse: Warehouse, run_id: str) -> Folder:
    return warehouse.quarantine("unanswered_titles", run_id)
