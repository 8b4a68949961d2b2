"""Populate the vault's three job tables from the audit columns of its links."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import utc_date
from topicloom.functions.keys import hex_digest
from topicloom.operators.facts import with_registered_flag
from topicloom.schemas import HUB_JOB, LINK_JOB, SAT_JOB, Table
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.vault import LINK_ID, Vault
from topicloom.sources.warehouse import Warehouse


def record_jobs(warehouse: Warehouse, vault: Vault, run_id: str) -> DataFrame:
    """Record each load (a distinct link provenance and timestamp) as a job and associate its links with that job.

    A link gets one job link for each of its registered models, and a job is ``partial`` if any link has none. Keys
    are hashes of the business keys, so a rerun under any ``run_id`` inserts only new rows.
    Returns one row per job with its ``status`` and its ``links`` and ``job_links`` counts.
    """
    warehouse.create(HUB_JOB, SAT_JOB, LINK_JOB)
    algorithms_by_link = (
        with_registered_flag(vault.link_algorithms, vault.algorithms, "algorithm")
        .filter("registered")
        .groupBy(LINK_ID)
        .agg(F.expr("collect_set(algorithm) AS algorithms"))
    )
    links = checkpoint_and_clean_shuffles(
        vault.links.withColumnRenamed("created_at", "loaded_at").join(
            algorithms_by_link, LINK_ID, "left"
        )
    )
    job_id = hex_digest("provenance", "string(unix_micros(loaded_at))")

    jobs = (
        links.groupBy("provenance", "loaded_at")
        .agg(
            F.expr(
                "if(every(algorithms IS NOT NULL), 'complete', 'partial') AS status"
            ),
            F.expr("count(*) AS links"),
            F.expr("sum(ifnull(array_size(algorithms), 0)) AS job_links"),
        )
        .withColumns(
            {
                "hub_job_name": F.expr("provenance"),
                HUB_JOB.key: job_id,
                "run_date_time": utc_date("loaded_at"),
            }
        )
        .withColumn(SAT_JOB.key, hex_digest(HUB_JOB.key, "status"))
    )
    jobs = checkpoint_and_clean_shuffles(
        jobs.selectExpr(
            "*", "current_timestamp() AS created_at", "current_user() AS created_by"
        )
    )
    job_links = links.withColumns(
        {"algorithm": F.explode("algorithms"), HUB_JOB.key: job_id}
    )
    job_links = job_links.withColumn(LINK_JOB.key, hex_digest(LINK_ID, "algorithm"))

    def append_new_rows(table: Table, df: DataFrame) -> None:
        new_rows = (
            df.join(warehouse.read(table), table.key, "left_anti")
            if warehouse.stored(table)
            else df
        )
        warehouse.append(table, new_rows, load_id=run_id, load_source="job_runs")

    writes = ((HUB_JOB, jobs), (SAT_JOB, jobs), (LINK_JOB, job_links))
    run_concurrently(
        warehouse.spark, *(partial(append_new_rows, *write) for write in writes)
    )
    return jobs.select(
        "hub_job_name",
        "loaded_at",
        HUB_JOB.key,
        "run_date_time",
        "status",
        "links",
        "job_links",
    )
