"""Equal texts, found by a stream that remembers every text it has seen.

The stream's state is kept on disk (RocksDB) and never expires.  For every digest it holds the row
that stays, with the file and row where its content lies, and the number of equal texts.  A row
whose digest is already known is compared with that content in full before it counts as a copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_root

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Groups above a share of all rows are split over several tasks; so many at most can be above it.
MOST_LARGE_GROUPS = 100_000


def normalised(text: F.Column) -> F.Column:
    """The text with every run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: F.Column) -> F.Column:
    return F.sha2(text, 256)


def _placed(rows: DataFrame, digest) -> DataFrame:
    """Each row's text, digest and place; the smallest place has the smallest id, null ids last."""
    return (rows.select("doc_id", "_metadata.file_path", "_metadata.row_index",
                        normalised(F.col("text")).alias("text"))
            .select("text", F.coalesce(digest(F.col("text")), F.lit("")).alias("digest"),
                    F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "file_path", "row_index")
                    .alias("place")))


def remember(spark: SparkSession, path: str, memory: str, digest=sha256,
             files_per_batch: int = 10_000, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Stream the files at ``path`` that ``memory`` has not seen, and return all it holds.

    One row per digest: ``digest, keep`` (the place of the row that stays) and ``n``.  ``memory``
    is a checkpoint folder that all executors share; a stopped run continues from it.
    """
    table = spark.read.parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small stores should not each claim room for their logs in advance.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", 8 + table.count() // rows_per_partition)
    # A stream starts at a folder or a pattern; this pattern matches the path alone.
    stream = (session.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{path[:-1]}[{path[-1]}]"))
    groups = (_placed(stream, digest).groupBy("digest")
              .agg(F.min("place").alias("keep"), F.count("*").alias("n")))
    (groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", memory)
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.format("statestore").load(memory)
            .select("key.digest", F.col("value.min").alias("keep"), F.col("value.count").alias("n")))


def exact_copies(spark: SparkSession, path: str, root: str, digest=sha256) -> DataFrame:
    """One row per row of the Parquet table at ``path``, saying which equal row stays.

    Columns: ``doc_id, keep_id`` (the smallest ``doc_id`` of equal texts), ``group_size, kept`` and
    ``text_sha256`` of the text with its white space normalised.  Null and empty texts are equal.
    A null id is larger than any other; of rows with the same id, the first in the first file
    stays.  Other columns are ignored, and an empty table gives no rows.  ``root`` is a shared
    folder for the stream's memory and the decisions.  Called again with the same ``path`` and
    ``root/memory`` after files were added, only those are read by the stream.
    """
    run = f"{root}/run-{uuid.uuid4().hex}"
    remember(spark, path, f"{root}/memory", digest).write.parquet(f"{run}/groups")
    groups = spark.read.parquet(f"{run}/groups")
    total = groups.agg(F.sum("n")).first()[0] or 0
    most = max(100, total // MOST_LARGE_GROUPS)
    parts = F.ceil(F.col("n") / most).cast("int")
    large = groups.where(F.col("n") > most).select("digest", parts.alias("parts"))
    split = groups.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = (_placed(spark.read.parquet(path), digest)
            .join(F.broadcast(large), "digest", "left")
            .withColumn("part", F.pmod(F.xxhash64("place"), F.coalesce("parts", F.lit(1))).cast("int"))
            .join(split, ["digest", "part"]))
    # Both sides of the comparison take the same columns from ``rows``, and no place is smaller than
    # the one that stays, so Spark deals the texts once for both.
    copy = (F.col("n") > 1) & (F.col("place") != F.col("keep"))
    contents = (rows.where((F.col("n") > 1) & (F.col("place") <= F.col("keep")))
                .select("digest", F.col("text").alias("content"),
                        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    other = F.when(copy & (F.col("text") != F.col("content")), F.col("text"))
    decisions = (rows.join(contents, ["digest", "part"], "left")
                 .select("place", "digest", "keep", "n", other.alias("other"),
                         F.sha2("text", 256).alias("text_sha256")))
    decisions.write.parquet(f"{run}/decisions")
    decisions = spark.read.schema(decisions.schema).parquet(f"{run}/decisions")
    if not decisions.where("other is not null").isEmpty():
        decisions = _regrouped(decisions)
    return decisions.select("place.doc_id", F.col("keep.doc_id").alias("keep_id"),
                            F.col("n").alias("group_size"), (F.col("place") == F.col("keep"))
                            .alias("kept"), "text_sha256")


def _regrouped(decisions: DataFrame) -> DataFrame:
    """Decisions where different texts that share a digest are groups of their own."""
    texts = (decisions.groupBy("digest", "other")
             .agg(F.min("place").alias("keep"), F.count("*").alias("n")))
    return (decisions.drop("keep", "n").alias("d")
            .join(texts.alias("t"), (F.col("d.digest") == F.col("t.digest"))
                  & F.col("d.other").eqNullSafe(F.col("t.other")))
            .select("d.*", "t.keep", "t.n"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_copies(spark, f"{folder.rstrip('/')}/documents.parquet",
                        new_run_root(spark, "exact_copies"))
