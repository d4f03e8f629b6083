"""Validity stamps of dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity: every dimension row is valid until this instant.
ACTIVE_TO = "2099-12-31 00:00:00"


def active_to() -> Column:
    return F.lit(ACTIVE_TO).cast("timestamp_ntz")


def stamp_validity(active_from: Column) -> dict[str, Column]:
    return {"active_from": active_from, "active_to": active_to()}
