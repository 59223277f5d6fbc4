"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns them with the same columns;
the last returns the packed sequences.  Between stages the documents are written and read
again, so a lost executor costs one stage at most.  Documents without an id take part like
the others; among copies, one with an id below 2**62 stays before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.copies import fold_case, mark_copies
from panelkit.llm.language import UNKNOWN, fit_languages, predict_languages
from panelkit.llm.mixing import mix_sources
from panelkit.llm.packing import pack_documents
from panelkit.llm.similar import similar_groups
from panelkit.llm.tokens import tokenizer_path
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables


def with_row_id(docs: DataFrame) -> DataFrame:
    """(row, row_id): each row as one value, so that no column name can clash with those used on
    the way, and the document's id, or without one a number from 2**62 up made from its text."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", made).alias("row_id"))


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of documents without a label, and drop those in no language: without
    text or without a letter in it.  Labels stay as they are.  Where no document is labelled,
    languages can't be told apart and every text with a letter stays."""
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, doc_id="row")
    named = F.coalesce("doc_id.lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != UNKNOWN).select([named if name == "lang" else f"doc_id.{name}" for name in docs.columns])


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    kept = mark_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256"))
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own_id"), F.sha2(fold_case(F.col("text")), 256).alias("own_sha256"))
    same = marked["own_id"].eqNullSafe(kept["kept_id"]) & (marked["own_sha256"] == kept["kept_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_sha256"]).select("row.*")


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = with_row_id(docs)
    groups = similar_groups(rows.select("row_id", "row.text"), doc_id="row_id")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id")).distinct()
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their shares."""
    rows = with_row_id(docs)
    taken = mix_sources(rows.select("row_id", "row.text", "row.source"), doc_id="row_id").where("taken > 0")
    copies = taken.groupBy(F.col("doc_id").alias("row_id")).agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("copies"))
    return rows.join(copies, "row_id").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = Tables(spark, folder).documents
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, folder))
    return docs
