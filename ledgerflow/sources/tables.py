"""Read the raw source tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import SOURCES


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` read with the declared schema of ``name``."""
    return spark.read.schema(SOURCES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceFolder:
    """The eight source tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            frames = self.__dict__.setdefault("_frames", {})
            if name not in frames:
                frames[name] = read_source(self.spark, self.folder, name)
            return frames[name]
        raise AttributeError(name)
