"""Tag feed entries with topics and keep the results in a Data Vault."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topicloom import schemas
from topicloom.models.configured import (
    get_configured_completer,
    get_configured_embedder,
)
from topicloom.models.embedders import (
    FakeEmbedder,
    HashedWordsEmbedder,
    InstructedEmbedder,
)
from topicloom.operators.facts import ROUTES
from topicloom.operators.pacing import RateLimits
from topicloom.plans import classify, report_upkeep, tagging
from topicloom.plans.batch_tagging import MAX_FILE_BYTES, TaggingBatch
from topicloom.plans.install import ensure_vault, install
from topicloom.plans.registry import upsert_algorithm
from topicloom.plans.vault_load import load_all, load_counts
from topicloom.plans.vault_merge import merge_staging
from topicloom.queries import (
    classifying,
    entries,
    learning,
    matching,
    staging,
    streams,
    vault,
)
from topicloom.queries import tagging as tagging_queries
from topicloom.queries.inputs import read_recorded_vectors
from topicloom.reports.views import GENERAL_VIEW, TAXONOMY_VIEW
from topicloom.session import build_session
from topicloom.sources.tables import conform_to_schema, read_table
from topicloom.sources.warehouse import Warehouse

LIST_FORMATS = {
    "json": classify.JSON_LISTS,
    "json-placeholder": classify.JSON_LISTS_WITH_PLACEHOLDER,
    "flat": classify.FLAT_LISTS,
}
TAG_FORMATS = {
    "json": tagging.RAW_TITLES_JSON,
    "clean-json": tagging.CLEAN_TITLES_JSON,
    "comma-text": tagging.CLEAN_TITLES_COMMA_TEXT,
}
HISTORIES = {"loads": load_counts, "tagging": tagging.run_history}
EMBEDDING_MODELS = {
    "configured": lambda spark, _: get_configured_embedder(spark),
    "instruct": lambda spark, _: InstructedEmbedder(get_configured_embedder(spark)),
    "hashed-words": lambda *_: HashedWordsEmbedder(),
    "fake": lambda *_: FakeEmbedder(),
    "recorded": lambda spark, options: read_recorded_vectors(
        spark, _get_data_dir(options)
    ),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in (
            entries,
            matching,
            classifying,
            tagging_queries,
            staging,
            vault,
            streams,
            learning,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark, options.namespace, options.location, options.typed_lists, options.buckets
    )
    warehouse.create(*schemas.STAGING_TABLES)
    ensure_vault(warehouse)
    return warehouse


def _entries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.entries_table:
        return conform_to_schema(
            spark.table(options.entries_table), schemas.ENTRY_TEXTS
        )
    return read_table(spark, _get_data_dir(options), schemas.ENTRIES)


def _read_topics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.topics_table:
        return spark.table(options.topics_table)
    return read_table(spark, _get_data_dir(options), schemas.TOPICS)


def _get_data_dir(options: argparse.Namespace) -> str:
    if options.data is None:
        raise SystemExit(
            "This run reads a table from the input folder, so it needs --data."
        )
    return options.data


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _install(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        spark, options.namespace, options.location, options.typed_lists, options.buckets
    )
    install(warehouse, options.drop_first)


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    upsert_algorithm(
        _open_warehouse(spark, options), options.algorithm_id, options.algorithm_name
    )


def _classify(spark: SparkSession, options: argparse.Namespace) -> None:
    model = EMBEDDING_MODELS[options.model](spark, options)
    model = replace(model, name=options.model_name or model.name)
    classifier = classify.Classifier(
        model, LIST_FORMATS[options.lists], options.percent
    )
    warehouse = _open_warehouse(spark, options)
    input_entries = _entries(spark, options)
    if options.only_new:
        input_entries = classify.find_unstaged_entries(
            warehouse, input_entries, model.name
        )
        classifier = classifier.limited_to(input_entries)
    classify.classify_entries(
        warehouse,
        input_entries,
        _read_topics(spark, options),
        classifier,
        options.run_id,
        options.newest,
    )


def _tag(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.model == "recorded":
        model = tagging.RecordedCompletions(
            read_table(spark, _get_data_dir(options), schemas.COMPLETIONS)
        )
    else:
        is_echo = options.model == "echo"
        model = (
            tagging.ECHO_MODEL
            if is_echo
            else tagging.LanguageModel.hosted(get_configured_completer(spark))
        )
        limits = options.per_minute and RateLimits(*options.per_minute)
        overrides = {
            "max_concurrent_calls": options.max_concurrent_calls,
            "attempts": options.attempts,
            "limits": limits,
        }
        policy = replace(
            model.policy,
            **{name: value for name, value in overrides.items() if value is not None},
        )
        model = replace(
            model, policy=policy, wave_titles=options.wave_titles or model.wave_titles
        )
    model = replace(model, name=options.model_name or model.name)
    warehouse = _open_warehouse(spark, options)
    tag_format = TAG_FORMATS[options.form]
    tagging.tag_titles(
        warehouse,
        _entries(spark, options),
        model,
        options.run_id,
        tag_format,
        options.newest,
    )


def _send_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    batch = TaggingBatch(
        _open_warehouse(spark, options),
        options.batch_id,
        max_file_bytes=options.max_file_bytes,
    )
    batch.submit(_entries(spark, options))
    print(batch.request_files.current())


def _read_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    batch = TaggingBatch(
        warehouse,
        options.batch_id,
        options.model_name,
        max_file_bytes=options.max_file_bytes,
    )
    batch.reconcile(options.answers, options.delivery_id).groupBy(
        "outcome"
    ).count().show()
    print(batch.files_to_resend(options.delivery_id).current())


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    run_filter = {"run_id": options.run_id} if options.run_id else {}
    staging_dfs = [
        warehouse.read(table, **run_filter) for table in schemas.STAGING_TABLES
    ]
    if options.only_new:
        for df, route in zip(staging_dfs, ROUTES):
            merge_staging(warehouse, df, route, options.load_id)
    else:
        load_all(warehouse, *staging_dfs, options.load_id, options.strict)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        spark.table(_open_warehouse(spark, options).name(options.view)), options
    )


def _update_report(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.retire is not None:
        change = report_upkeep.AlgorithmRetired(options.retire)
    else:
        change_type = (
            report_upkeep.LoadsAdded if options.add else report_upkeep.LoadsTakenBack
        )
        change = change_type(*(options.add or options.take_back))
    warehouse = _open_warehouse(spark, options)
    change_log = report_upkeep.TaxonomyReport(warehouse, warehouse).apply(
        options.number, change
    )
    _write_or_show(change_log.filter(f"change_number = {options.number}"), options)


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(HISTORIES[options.of](_open_warehouse(spark, options)), options)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = named_queries()[options.name]
    kwargs = {
        name: value
        for name in ("save_to", "feed_id")
        if (value := getattr(options, name)) is not None
    }
    if unsupported_args := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} takes no {' or '.join(sorted(unsupported_args))}."
        )
    _write_or_show(query(spark, _get_data_dir(options), **kwargs), options)


def build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--namespace", required=True, help="catalog namespace of staging and the vault"
    )
    warehouse_args.add_argument(
        "--location", help="folder of the namespace; by default the catalog chooses"
    )
    warehouse_args.add_argument(
        "--typed-lists", action="store_true", help="give a new warehouse array columns"
    )
    warehouse_args.add_argument(
        "--buckets", type=int, help="store a new warehouse's vault in this many buckets"
    )
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--data", help="folder of input tables, each named NAME.parquet"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )
    run_args = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_args, input_args]
    )
    run_args.add_argument(
        "--run-id",
        required=True,
        help="repeat an id to retry, or choose a new one to append",
    )
    run_args.add_argument(
        "--entries-table", help="read the entries from this catalog table instead"
    )
    run_args.add_argument(
        "--newest", type=int, help="work on only this many of the newest entries"
    )
    run_args.add_argument("--model-name", help="stage the results under this name")

    parser = argparse.ArgumentParser(prog="topicloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command(
        "install", _install, "create staging, the vault and its views", warehouse_args
    )
    subparser.add_argument(
        "--drop-first", action="store_true", help="start empty; the old files are kept"
    )

    subparser = add_command(
        "register",
        _register,
        "insert or rename a model in the registry",
        warehouse_args,
    )
    subparser.add_argument("algorithm_id")
    subparser.add_argument("algorithm_name")

    subparser = add_command(
        "classify",
        _classify,
        "match entries against the taxonomy into scored staging",
        run_args,
    )
    subparser.add_argument("--model", choices=EMBEDDING_MODELS, default="configured")
    subparser.add_argument(
        "--topics-table",
        help="read the taxonomy from this catalog table, which needs a topic column",
    )
    subparser.add_argument(
        "--only-new",
        action="store_true",
        help="skip entries that this model has already staged",
    )
    subparser.add_argument("--lists", choices=LIST_FORMATS, default="json")
    subparser.add_argument(
        "--percent", type=float, default=10, help="width of the score band"
    )

    subparser = add_command(
        "tag",
        _tag,
        "ask a language model for each title's topics into general staging",
        run_args,
    )
    subparser.add_argument(
        "--model", choices=("configured", "echo", "recorded"), default="configured"
    )
    subparser.add_argument("--form", choices=TAG_FORMATS, default="json")
    subparser.add_argument("--max-concurrent-calls", type=int)
    subparser.add_argument(
        "--wave-titles",
        type=int,
        help="store the answers after about this many titles each time",
    )
    subparser.add_argument(
        "--attempts", type=int, help="give a title up after this many failed calls"
    )
    subparser.add_argument(
        "--per-minute",
        type=int,
        nargs=2,
        metavar=("REQUESTS", "TOKENS"),
        help="the service's limits",
    )

    batch_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    batch_args.add_argument("--batch-id", required=True)
    batch_args.add_argument("--max-file-bytes", type=int, default=MAX_FILE_BYTES)
    subparser = add_command(
        "send-batch",
        _send_batch,
        "write request files for a batch service",
        batch_args,
        input_args,
    )
    subparser.add_argument(
        "--entries-table", help="read the entries from this catalog table instead"
    )
    subparser = add_command(
        "read-batch",
        _read_batch,
        "stage a batch service's answers, and write what to send again",
        batch_args,
    )
    subparser.add_argument(
        "--answers", required=True, help="file or folder of JSON Lines"
    )
    subparser.add_argument(
        "--delivery-id",
        required=True,
        help="repeat an id to retry; new answers need a new one",
    )
    subparser.add_argument(
        "--model-name",
        default=tagging.DEFAULT_MODEL_NAME,
        help="stage the results under this name",
    )

    subparser = add_command(
        "load", _load, "load both staging tables into the vault", warehouse_args
    )
    subparser.add_argument(
        "--load-id",
        required=True,
        help="repeat an id to retry, or choose a new one to append",
    )
    subparser.add_argument("--run-id", help="load only this run's staged rows")
    mode_group = subparser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="fail before any write if a row would be rejected",
    )
    mode_group.add_argument(
        "--only-new",
        action="store_true",
        help="skip results that the vault already holds",
    )

    subparser = add_command(
        "report", _report, "read one of the vault's views", warehouse_args, output_args
    )
    subparser.add_argument("view", choices=(TAXONOMY_VIEW, GENERAL_VIEW))

    subparser = add_command(
        "update-report",
        _update_report,
        "apply one change to the stored report",
        warehouse_args,
        output_args,
    )
    subparser.add_argument(
        "number", type=int, help="the change's number, from 1; repeat it to retry"
    )
    change_group = subparser.add_mutually_exclusive_group(required=True)
    for flag in ("--add", "--take-back"):
        change_group.add_argument(
            flag,
            type=_moment,
            nargs=2,
            metavar=("SINCE", "UNTIL"),
            help="the loads of a time, in UTC",
        )
    change_group.add_argument("--retire", metavar="ALGORITHM_ID")

    subparser = add_command(
        "history",
        _history,
        "list the counts that loads or tagging runs stored",
        warehouse_args,
        output_args,
    )
    subparser.add_argument("of", choices=HISTORIES)

    subparser = add_command(
        "query",
        _query,
        "run a ready-made query over a folder of input tables",
        input_args,
        output_args,
    )
    subparser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    subparser.add_argument(
        "--save-to",
        help="folder for the model that the query fits or the tables that it rewrites",
    )
    subparser.add_argument(
        "--feed-id", type=int, help="the feed that withdraw_feed takes down"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
