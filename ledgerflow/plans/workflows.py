"""The scheduled workflows, run side by side by writers that know nothing of each other.

Each writer opens the warehouse for itself, as a separate process does, and sees others' work only
once it is committed.  No workflow waits for another: the dimensional layer may run before staging
has anything, and rows whose parent is missing wait until it is there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.pipeline import (
    DDS_TABLES, DOC_TABLES, ID_WORKFLOWS, MART_TABLES, STAGING_TABLES, STORED, TS_WORKFLOWS,
    WarehouseLoads, run_together)
from ledgerflow.plans.staging import DOCUMENT_START
from ledgerflow.session import new_run_root
from ledgerflow.storage import ConcurrentCommit, Warehouse

Workflow = Callable[[WarehouseLoads], bool]


def create_tables(loads: WarehouseLoads) -> bool:
    """Create all tables that are not there yet, empty and in one commit."""
    absent = [t for t in STORED if not loads.wh.exists(t)]
    if absent:
        loads.wh.commit({t: [] for t in absent if t not in loads.PARTITIONED},
                        partitions={t: {} for t in absent if t in loads.PARTITIONED})
    return bool(absent)


def stage_loyalty(loads: WarehouseLoads) -> bool:
    return any([loads.stage_by_id(table).changed for table in ID_WORKFLOWS])


def stage_documents(loads: WarehouseLoads) -> bool:
    return any([loads.stage_documents(kind).changed for kind in DOC_TABLES])


def stage_courier_api(loads: WarehouseLoads) -> bool:
    return any([loads.stage_couriers().changed, loads.stage_deliveries().changed])


def settlement_report(loads: WarehouseLoads) -> bool:
    return loads.refresh_mart("dm_settlement_report")


def courier_ledger(loads: WarehouseLoads) -> bool:
    return loads.refresh_mart("dm_courier_ledger")


WORKFLOWS: list[Workflow] = [create_tables, stage_loyalty, stage_documents, stage_courier_api,
                             WarehouseLoads.run_dds, settlement_report, courier_ledger]


def run_side_by_side(spark: SparkSession, root: str, source_dir: str,
                     workflows: list[Workflow] = WORKFLOWS) -> int:
    """Run all workflows at the same time, each again until none changes anything.

    A workflow whose commit would overwrite another's is run again on what that one left.
    Returns the number of times all were run.
    """
    def run(workflow: Workflow) -> bool:
        loads = WarehouseLoads(spark, Warehouse(spark, root), source_dir)
        while True:
            try:
                return workflow(loads)
            except ConcurrentCommit:
                loads.wh.refresh()

    turns = 1
    while any(run_together([partial(run, workflow) for workflow in workflows])):
        turns += 1
    return turns


def concurrent_workflows_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and cursor of every table after the workflows ran side by side into one warehouse."""
    root = new_run_root(spark, "side_by_side")
    run_side_by_side(spark, root, source_dir)
    loads = WarehouseLoads(spark, Warehouse(spark, root), source_dir)
    times = {table: TS_WORKFLOWS[kind] for kind, (_, table) in DOC_TABLES.items()}
    cursors = [(t, loads.wh.cursor(ID_WORKFLOWS[t], -1) if t in ID_WORKFLOWS else None,
                loads.wh.cursor(times[t], DOCUMENT_START) if t in times else None)
               for t in STAGING_TABLES + DDS_TABLES + MART_TABLES]
    saved = spark.createDataFrame(cursors, "table_name string, last_loaded_id bigint, ts string")
    return loads.row_counts([t for t, *_ in cursors]).join(saved, "table_name").selectExpr(
        "table_name", "row_count", "last_loaded_id", "cast(ts as timestamp_ntz) as last_loaded_ts")
