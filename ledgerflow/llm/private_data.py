"""Personal data by patterns, and more of it by the company it keeps.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  These seed a
search for identifiers no fixed pattern describes: the two words before a seed are a context, and
a context that mostly precedes identifiers of one kind makes other values after it likely ones of
that kind, which in turn speak for further contexts.  Contexts and values score each other over a
few turns; values in contexts that end up trusted are personal data too.

Everything here is DataFrame expressions; no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read_texts, whole_texts
from ledgerflow.session import new_run_root

# In the order in which kinds are listed.  Possessive repeats and the look-behinds only keep the
# matcher from trying starts and lengths that cannot succeed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# What may be an identifier: a word, or what follows a quote, colon or equals sign, of 4 digits
# or more.
VALUE = r"(?<![^\s\"'(<=:])(?:[^\s0-9\"']*+[0-9]){4}(?:[^\s\"']*[A-Za-z0-9])?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of payment cards."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match must fulfil beyond its pattern."""
    return lambda match: _passes(kind, match["value"])


def _passes(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, "[.]"), lambda part: F.length(
            F.regexp_replace(part, "^0+(?=.)", "")).between(1, 3)
            & (F.coalesce(part.try_cast("decimal(38,0)"), F.lit(999)) <= 255))
    if kind == "card":
        return size.between(12, 19) & _luhn(_digits(value))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add array ``name``: start, end (code points), value and the text before, of each match."""
    rows = docs.withColumn("hits", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rows = rows.withColumn("gaps", F.when(F.size("hits") > 0, F.split("text", pattern, -1)))
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    none = F.array().cast(kind)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gaps"])
        end = start + F.length(x["hits"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["hits"].alias("value"),
            F.substring(x["gaps"], -80, 80).alias("before")))).cast(kind).alias("found"))

    paired = F.filter(F.arrays_zip("hits", "gaps"), lambda x: x["hits"].isNotNull())
    found = F.aggregate(paired, F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                        lambda state: state["found"])
    return rows.withColumn(name, F.when(F.size("hits") > 0, found).otherwise(none)) \
        .drop("hits", "gaps")


def _context(before: Column) -> Column:
    """The last two words before a value, lower case, digits alike."""
    return F.regexp_replace(F.lower(F.regexp_extract(
        before, r"(\S+\s+\S+\s*)$", 1)), "[0-9]+", "0")


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``base`` spans and ``mentions`` (values with their contexts)."""
    rows = whole_texts(docs)
    for kind, pattern in PATTERNS.items():
        rows = _matches(rows, kind, pattern).withColumn(
            kind, F.filter(kind, _valid(kind)))
    rows = _matches(rows, "other", VALUE)
    span = lambda order: lambda x: F.struct(x["start"], F.lit(order).alias("kind"), x["end"])
    rows = rows.withColumn("base", F.array_sort(F.concat(
        *(F.transform(kind, span(i)) for i, kind in enumerate(KINDS)))))
    free = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    mention = lambda order: lambda x: F.struct(
        x["start"], x["end"], x["value"], _context(x["before"]).alias("context"),
        F.lit(order).cast("int").alias("kind"))
    return rows.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "base",
        F.concat(*(F.transform(kind, mention(i)) for i, kind in enumerate(KINDS)),
                 F.transform(F.filter("other", free), mention(None))).alias("mentions"))


def trusted_contexts(mentions: DataFrame, turns: int, trust: float, seeds: int) -> DataFrame:
    """``context`` and ``kind`` of contexts that nearly always precede identifiers of that kind.

    A context's score is the summed score of its distinct values over their number plus one; a
    value's score is that of its best context, and 1 for seeds.  Contexts with fewer than
    ``seeds`` different values of a kind say nothing.
    """
    pairs = mentions.where("context <> ''").select("context", "value", "kind").distinct()
    sizes = pairs.groupBy("context").agg(F.countDistinct("value").alias("n"))
    known = pairs.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score"))
    scores = known.distinct()
    for _ in range(turns):
        contexts = (pairs.select("context", "value").distinct().join(scores, "value")
                    .groupBy("context", "kind")
                    .agg(F.sum("score").alias("total"), F.count("*").alias("values"))
                    .where(F.col("values") >= seeds).join(sizes, "context")
                    .select("context", "kind", (F.col("total") / (F.col("n") + 1)).alias("score"))
                    .where(F.col("score") >= trust).checkpoint())
        found = pairs.where("kind is null").select("context", "value").join(contexts, "context")
        scores = (known.union(found.select("value", "kind", "score"))
                  .groupBy("value", "kind").agg(F.max("score").alias("score")))
    best = contexts.groupBy("context").agg(F.max(F.struct("score", -F.col("kind"))).alias("best"))
    return best.select("context", (-F.col("best")["col2"]).alias("kind"))


def find_spans(docs: DataFrame, turns: int = 3, trust: float = 0.6, seeds: int = 3) -> DataFrame:
    """``doc_id``, ``text_key``, ``base`` and ``spans`` (base and discovered) of every row."""
    path = f"{new_run_root(docs.sparkSession, 'private-data')}/scan"
    found = scan(docs)
    found.write.parquet(path)
    found = docs.sparkSession.read.schema(found.schema).parquet(path)
    mentions = found.select("doc_id", "text_key", F.inline("mentions"))
    contexts = trusted_contexts(mentions, turns, trust, seeds)
    added = (mentions.where("kind is null").drop("kind").join(contexts, "context")
             .groupBy("text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")))
    return (found.join(added, "text_key", "left")
            .select("doc_id", "text_key", "base", F.when(F.col("added").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "added"))).alias("spans")))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def private_data(docs: DataFrame) -> DataFrame:
    """Counts and spans (``kind:start:end``) of personal data in every whole text.

    ``n_*`` and ``base_sha256`` cover the fixed patterns, ``spans`` also what contexts add.  Null
    texts are empty, repeated rows are reported each, other columns are ignored.
    """
    count = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    return find_spans(docs).select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents, with all columns, each span of personal data replaced by ``<kind>``.

    Overlapping spans become one replacement; ``n_chars``, where there, follows the new text.
    """
    # Equal texts have equal spans, so a text's key is enough to find them.
    found = find_spans(docs).where("size(spans) > 0").groupBy("text_key").agg(
        F.first("spans").alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    inner = docs.select(F.struct("*").alias("row"))           # keeps clashing names apart
    rows = inner.withColumn("text_key", F.xxhash64("row.text")).join(found, "text_key", "left")

    def step(state: Column, x: Column) -> Column:
        text = F.col("row.text")
        new = x["start"] >= state["at"]
        shown = F.concat(state["out"], F.substring(text, state["at"] + 1, x["start"] - state["at"]),
                         F.lit("<"), F.get(names, x["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(new, shown).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(
                            F.col("row.text"), s["at"] + 1, F.length("row.text"))))
    rows = rows.withColumn("clean", F.when(F.col("spans").isNull(), F.col("row.text"))
                           .otherwise(clean))
    changed = {"text": F.col("clean"), "n_chars": F.when(
        F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("clean").cast("long"))
        if "n_chars" in docs.columns else None}
    return rows.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    return private_data(read_texts(spark, folder))
