"""The operators applied to the stored tables, with production parameters.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row a
document, page, piece or neighbour, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import score_texts
from tessera.llm.licences import scan_licences
from tessera.llm.line_rules import clean_lines
from tessera.llm.mixing import plan_mix
from tessera.llm.near_copies import group_near_copies
from tessera.llm.neighbours import nearest
from tessera.llm.packing import pack, token_pieces
from tessera.llm.phrases import collocations
from tessera.llm.repeats import mark_repeats
from tessera.llm.toxicity import fit_toxicity, toxicity_score
from tessera.llm.url_rules import judge_urls

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str, parts: int) -> Column:
    """True for the documents that models must not learn from: one part of ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder`` (by default what TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents, half as large again, takes of each."""
    planned = plan_mix(table(spark, data_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", "taken")


def check_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text, and whether line-first cleaning keeps it."""
    judged = clean_lines(table(spark, data_dir, "documents").select("doc_id", "text"), with_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_lost_words")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deciding rule and the verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four fifths."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 5))
    model = fit_toxicity(docs, labels)
    return (docs.withColumn("score", toxicity_score(docs, model))
            .select("doc_id", held_out("doc_id", 5).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a sequence of 4096 tokens for every piece of every document, and a checksum of its ids."""
    packed = pack(token_pieces(table(spark, data_dir, "documents"), tokenizer_file()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    scored = score_texts(docs, ~held_out("doc_id", 10))
    return scored.select("doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements in every document."""
    return scan_licences(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licences")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, and which one stays."""
    return group_near_copies(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones."""
    return mark_repeats(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"))
