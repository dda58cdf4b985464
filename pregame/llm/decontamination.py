"""Find benchmark items inside training documents.

An item counts as contained when at least ``least`` of its distinct five-word shingles
occur in a document, however long that is. An item of fewer words is one shingle of its own
length, and the documents are searched for runs of that length too. Items are partitioned
by size. Each partition
has its own MinHash sketch length: one more than the shingles that a contained item of
that size may miss. So at least one of the item's smallest hashes occurs in every document
that contains it, and looking up the documents' shingles in the sketches misses nothing.
Every candidate is then confirmed by counting the shingles that both have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table

SHINGLE = 5
#: Item shingles up to which the items are broadcast: 16 bytes each with their sketches.
BROADCAST_SHINGLES = 2_000_000


def with_word_hashes(df: DataFrame) -> DataFrame:
    """Add ``words``, the hashes of the text's runs of letters and digits, without regard to case."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return df.withColumn("words", F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>")))


def shingles(length: int) -> Column:
    """A hash for each run of ``length`` of the ``words``, in order; none if there are fewer."""
    own = F.col("words")
    runs = F.transform(own, lambda w, i: F.xxhash64(w, *[F.get(own, i + k) for k in range(1, length)]))
    return F.slice(runs, 1, F.greatest(F.size(own) - length + 1, F.lit(0)))


def contained_items(documents: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for every item (item_id, text) inside a document (doc_id, text).

    Texts that are null or hold no words match nothing, and so do rows without an id.
    """
    items = with_word_hashes(items.where("item_id IS NOT NULL").select("item_id", "text"))
    wanted = shingles(SHINGLE)
    for length in range(1, SHINGLE):
        wanted = F.when(F.size("words") == length, shingles(length)).otherwise(wanted)
    short = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n").between(1, SHINGLE - 1)).distinct().collect()]
    items = items.select("item_id", F.array_distinct(wanted).alias("wanted"))
    texts = with_word_hashes(documents.where("doc_id IS NOT NULL").select("doc_id", "text"))
    runs = [shingles(length) for length in (SHINGLE, *sorted(short))]
    texts = texts.select("doc_id", (F.concat(*runs) if short else runs[0]).alias("shingles"))
    items = items.where(F.size("wanted") > 0)
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("wanted"))))  # of the item's size partition
    sketch_length = (F.floor(largest * (1 - least) + 1e-9) + 1).cast("int")
    sketches = items.select("item_id", F.explode(F.slice(F.array_sort("wanted"), 1, sketch_length)).alias("found"))
    containment = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    # The outer form keeps Spark from computing the shingles twice, for a filter on their number.
    found = F.explode_outer("shingles").alias("found")
    if (items.agg(F.sum(F.size("wanted"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        candidates = texts.select("doc_id", "shingles", found).join(F.broadcast(sketches), "found").join(F.broadcast(items), "item_id")
    else:
        candidates = texts.select("doc_id", found).join(sketches, "found").select("doc_id", "item_id").distinct()
        candidates = candidates.join(texts, "doc_id").join(items, "item_id")
    return (
        candidates.select("doc_id", "item_id", containment.alias("containment"))
        .where(F.col("containment") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
