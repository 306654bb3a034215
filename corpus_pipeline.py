"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; :func:`run`
writes every result as Parquet in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jobs import table, tokenizer_file
from tessera.llm.mixing import plan_mix, take_mix
from tessera.llm.near_copies import group_near_copies
from tessera.llm.packing import pack, token_pieces
from tessera.llm.repeats import mark_repeats
from tessera.llm.stored import stored
from tessera.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't call toxic."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(docs, model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: five-word shingles, similarity 0.8.

    The one with the smallest id stays. Rows are told apart by id and text, so only
    rows equal in both count as one; documents without an id or without words stay
    unless they are copies."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = group_near_copies(keyed, size=5, percent=80, doc_id="_key").select(F.col("doc_id").alias("_key"), "component_id")
    least = F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("_key")
    kept = keyed.select("_key", "doc_id").join(groups.distinct(), "_key").groupBy("component_id").agg(least)
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that earlier ones have."""
    left = (mark_repeats(docs, with_text=True).where("n_removed > 0")
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "kept_text").distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    text = F.coalesce("kept_text", "text")
    return (docs.join(left, same, "left").withColumns({"text": text, "n_chars": F.char_length(text).cast("long")})
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights: a document comes as often as the mix takes it."""
    mixed = take_mix(plan_mix(docs))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: the ids of every piece, its sequence and its place there."""
    return pack(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result is that of the last."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
