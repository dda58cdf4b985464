"""From raw documents to training tokens, in five stages.

Every stage works on all rows that the one before it kept, and its result is stored before
the next one starts, so a lost executor never costs more than one stage.

Columns beyond doc_id, text, source and lang pass through unchanged, whatever they are called.
Rows that repeat a doc_id share its fate. Rows without one are never taken for duplicates or
searched for benchmark items. Null and empty texts go in the first stage, and an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.llm.decontamination import contained_items
from pregame.llm.language import UNKNOWN, held_out, predicted, train
from pregame.llm.mixing import mix
from pregame.llm.simhash import near_duplicates
from pregame.llm.tokens import token_digests
from pregame.session import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in the one column of ``ids``."""
    ids = ids.toDF("dropped_id").distinct()
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without any letter go."""
    model = train(docs.where(~held_out()))
    return docs.where(predicted(model, F.col("text"))["lang_pred"] != UNKNOWN)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each class of near-duplicates."""
    found = near_duplicates(docs)
    return _without(docs, found.where("doc_id <> component_id").select("doc_id"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return _without(docs, contained_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; rows that share an id are taken alike."""
    copies = mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    number = "copy_" + "_".join(docs.columns)  # the only name that the documents cannot have
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]))
    return taken.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), copies["copies"])).alias(number)).drop(number)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards of the documents; returns each document's place, length and checksum in them."""
    return token_digests(docs)


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
