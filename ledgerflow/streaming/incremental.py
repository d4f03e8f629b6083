"""Incremental loading past a time cursor, with a caller's handler applied to each batch.

``IncrementalLoader.run`` reads the rows of a source past the saved cursor in
batches of ``limit`` rows extended through rows tied at the batch's last time
(so no row is lost at an edge), applies the handler with ``DataFrame.transform``
and commits the batch's rows and cursor together.  ``merge`` brings the batches
loaded since the last merge into the target.  A replayed or empty run changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.merge import latest_per_key, merge_newer
from ledgerflow.plans.batches import load_batches, time_batches
from ledgerflow.storage import Warehouse

Handler = Callable[[DataFrame], DataFrame]


class IncrementalLoader:
    """Moves a source into ``target`` past a time cursor named ``workflow_key``."""

    def __init__(self, warehouse: Warehouse, workflow_key: str, target: str, key: str,
                 time_col: str, start: str, limit: int | None,
                 handler: Handler | None = None, order_by: list[str] | None = None):
        self.wh = warehouse
        self.workflow_key = workflow_key
        self.target = target
        self.arrived = f"arrived_{target}"
        self.key = key
        self.time_col = time_col
        self.start = start
        self.limit = limit
        self.handler = handler or (lambda df: df)
        self.order_by = order_by or [time_col]

    def run(self, source: DataFrame) -> int:
        """Load batches until no row is past the cursor; the number of batches loaded."""
        cursor = self.wh.cursor(self.workflow_key, self.start)
        fresh = source.where(F.col(self.time_col) > F.lit(cursor).cast("timestamp_ntz"))
        return load_batches(self.wh, self.workflow_key,
                            time_batches(fresh, self.time_col, self.limit),
                            lambda batch: {self.arrived: batch.transform(self.handler)})

    def merge(self) -> None:
        """Merge the loaded batches into the target: per key, the newest row stays."""
        if not self.wh.folders(self.arrived):
            return
        rows = self.wh.read(self.arrived)
        if self.wh.exists(self.target):
            merged = merge_newer(self.wh.read(self.target), rows, self.key, self.order_by)
        else:
            merged = latest_per_key(rows, self.key, self.order_by)
        self.wh.commit({self.target: [self.wh.write_folder(self.target, merged)], self.arrived: []})
