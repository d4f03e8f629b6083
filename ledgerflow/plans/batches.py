"""Load all that lies past a time cursor in bounded batches, at a cost that grows with the rows.

The batches are cut in one pass over the source, each into a folder of its own, so that no batch
reads the rows of another.  What a batch gives is appended and committed together with its cursor;
merging into the target is left to the end of the load, which rewrites the target once, not once a
batch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_run_root
from ledgerflow.sources.cursors import ts_cursor_batches
from ledgerflow.storage import Warehouse

SIDE_BY_SIDE = 8      # batches computed at a time; they are committed in order of time


def time_batches(fresh: DataFrame, time_col: str, limit: int | None) -> list[tuple[DataFrame, str]]:
    """The batches of ``fresh`` with their last times, oldest first.

    A batch takes the ``limit`` oldest rows left and every further row tied with the last of them.
    """
    spark = fresh.sparkSession
    n, last = fresh.agg(F.count(F.lit(1)), F.max(time_col)).first()
    if not n:
        return []
    if limit is None or n <= limit:
        return [(fresh, str(last))]
    folder = f"{new_run_root(spark, 'batches')}/rows"
    numbered = ts_cursor_batches(fresh, time_col, limit,
                                 int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    numbered.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(folder)
    edges = (spark.read.schema(numbered.schema).parquet(folder).groupBy("batch_no")
             .agg(F.max(time_col).alias("edge")).orderBy("batch_no").collect())
    return [(spark.read.schema(fresh.schema).parquet(f"{folder}/batch_no={r['batch_no']}"),
             str(r["edge"])) for r in edges]


def load_batches(wh: Warehouse, cursor_key: str, batches: list[tuple[DataFrame, str]],
                 shape: Callable[[DataFrame], dict[str, DataFrame]]) -> int:
    """Append what ``shape`` makes of each batch to its tables; the number of batches.

    Rows and cursor of a batch are committed as one unit, so a load that stops goes on after the
    last whole batch.
    """
    def written(batch: tuple[DataFrame, str]) -> dict[str, list[str]]:
        return {name: [wh.write_folder(name, df)] for name, df in shape(batch[0]).items()}

    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        for (_, edge), folders in zip(batches, pool.map(written, batches), strict=True):
            wh.commit(cursors={cursor_key: edge}, appended=folders)
    return len(batches)
