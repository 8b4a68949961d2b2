"""End-to-end tests for the CLI, from installation in an empty directory to reporting."""

import pytest

from tests.doubles import entry, create_df
from tests.results import rows_of
from topicloom.cli import main
from topicloom.schemas import ENTRIES, SCORED_STAGING


def test_scheduled_run_from_install_to_report(spark, awkward_dir, tmp_path):
    warehouse_args = [
        "--namespace",
        "scheduled",
        "--location",
        str(tmp_path / "warehouse"),
    ]
    run_args = [
        *warehouse_args,
        "--data",
        awkward_dir,
        "--run-id",
        "2024-07-01",
        "--newest",
        "20",
    ]
    main(["install", *warehouse_args])
    main(["register", *warehouse_args, "Trial", "A trial model"])
    main(
        [
            "classify",
            *run_args,
            "--model",
            "fake",
            "--model-name",
            "Trial",
            "--percent",
            "5",
        ]
    )
    main(
        [
            "tag",
            *run_args,
            "--model",
            "echo",
            "--model-name",
            "Trial",
            "--form",
            "comma-text",
        ]
    )
    main(["load", *warehouse_args, "--load-id", "first", "--strict"])
    link_count = spark.table("scheduled.link_classified_content").count()
    assert link_count == 3 * 20 + spark.table("scheduled.general_staging").count()

    main(["load", *warehouse_args, "--load-id", "second", "--only-new"])
    assert spark.table("scheduled.link_classified_content").count() == link_count
    main(
        [
            "report",
            *warehouse_args,
            "taxonomy_topics",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert set(
        rows_of(spark.read.parquet(str(tmp_path / "report")), "algorithm_id")
    ) == {("Trial",)}


def test_runs_query_by_name(spark, awkward_dir, capsys):
    main(["query", "latest_entries", "--data", awkward_dir])
    assert "position" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", awkward_dir])


def test_catalog_tables_do_not_require_data_dir(spark, warehouse):
    entries_table = warehouse.name("news")
    topics_table = warehouse.name("subjects")
    create_df(spark, ENTRIES, entry(1, "A"), entry(2, "B")).write.saveAsTable(
        entries_table
    )
    spark.createDataFrame([("a",), ("b",)], "topic string").write.saveAsTable(
        topics_table
    )
    run_args = [
        "classify",
        "--namespace",
        warehouse.namespace,
        "--model",
        "fake",
        "--entries-table",
        entries_table,
        "--only-new",
    ]
    for run_id in ("one", "two"):
        main([*run_args, "--topics-table", topics_table, "--run-id", run_id])
    assert rows_of(warehouse.read(SCORED_STAGING), "entry_id", "run_id") == [
        (1, "one"),
        (2, "one"),
    ]
    with pytest.raises(SystemExit, match="--data"):
        main([*run_args, "--run-id", "three"])


def test_saves_fitted_model_to_requested_path(spark, awkward_dir, folder):
    main(
        [
            "query",
            "calibrate_match_scores",
            "--data",
            awkward_dir,
            "--save-to",
            folder.path,
        ]
    )
    assert "probability" in folder.read().columns
    with pytest.raises(SystemExit, match="takes no save_to"):
        main(
            ["query", "latest_entries", "--data", awkward_dir, "--save-to", folder.path]
        )


def test_sends_reads_and_loads_batch_into_bucketed_vault(
    spark, awkward_dir, tmp_path, capsys
):
    warehouse_args = [
        "--namespace",
        "batched",
        "--location",
        str(tmp_path / "warehouse"),
    ]
    main(["register", *warehouse_args, "--buckets", "2", "OpenAI", "A batch model"])
    main(["send-batch", *warehouse_args, "--batch-id", "july", "--data", awkward_dir])
    requests_df = spark.read.json(capsys.readouterr().out.strip())
    # Write a synthetic response for each request.
    requests_df.selectExpr(
        "request_id", "1 AS completion_id", "array('a') AS choices"
    ).write.json(f"{tmp_path}/answers")
    main(
        [
            "read-batch",
            *warehouse_args,
            "--batch-id",
            "july",
            "--answers",
            f"{tmp_path}/answers",
            "--delivery-id",
            "1",
        ]
    )
    main(["load", *warehouse_args, "--load-id", "first"])
    for kind in ("loads", "tagging"):
        main(["history", *warehouse_args, kind, "--output", str(tmp_path / kind)])
    loads_df, runs_df = (
        spark.read.parquet(str(tmp_path / kind)) for kind in ("loads", "tagging")
    )
    reported_counts = max(rows_of(loads_df, "row_count")), *rows_of(
        runs_df, "staged_titles"
    )
    assert (
        set(reported_counts)
        == {(requests_df.count(),)}
        == {(spark.table("batched.general_topics").count(),)}
    )


def test_materialized_report_reflects_load_and_model_retirement(
    spark, warehouse, awkward_dir
):
    warehouse_args = ["--namespace", warehouse.namespace]
    main(["register", *warehouse_args, "Fake Embeddings", "A trial model"])
    main(
        [
            "classify",
            *warehouse_args,
            "--data",
            awkward_dir,
            "--run-id",
            "one",
            "--newest",
            "3",
            "--model",
            "fake",
        ]
    )
    main(["load", *warehouse_args, "--load-id", "one"])
    main(["update-report", *warehouse_args, "1", "--add", "2000-01-01", "2200-01-01"])
    assert not spark.table(warehouse.name("taxonomy_report")).isEmpty()
    main(["update-report", *warehouse_args, "2", "--retire", "Fake Embeddings"])
    assert spark.table(warehouse.name("taxonomy_report")).isEmpty()
