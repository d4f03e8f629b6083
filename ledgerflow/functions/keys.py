"""Envelope keys of API records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import text_field


def object_key(record: Column) -> Column:
    """``_id`` when present and not the empty string, else ``delivery_id``.

    A blank-only ``_id`` counts as present; with both missing the key is null.
    """
    return F.coalesce(F.nullif(text_field(record, "$._id"), F.lit("")),
                      text_field(record, "$.delivery_id"))
