"""Turn raw documents into token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the session, the documents that are left and the folder of the
other tables. Its result is written before the next stage reads it, so a lost
executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.benchmark_overlap import find_items
from panelcast.llm.byte_bpe import RANKS_FILE, tokenized, tokenizer_path
from panelcast.llm.common import prepare, read_table, stored, whole_text
from panelcast.llm.ngram_join import link_alike
from panelcast.llm.personal_data import mask_personal_data
from panelcast.llm.toxicity import grade_toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the other columns in a struct, where no result of a stage can replace them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that were packed, some of them changed."""
    own = {"text": F.col("text"), **changed}
    return packed.select(*[(own[c] if c in own else F.col("others")[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    graded = grade_toxicity(_packed(docs), read_table(spark, sf_dir, "labels"))
    return _unpacked(graded.where("toxicity.toxic < 0.5"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies; documents without words stay.

    Every row is a document of its own, also if its id is null or stands on several rows;
    only then do the rows need numbers of their own, for which they are written once more.
    """
    prepare(spark)
    total, named, different = docs.agg(F.count("*"), F.count("doc_id"), F.countDistinct("doc_id")).first()
    if total == named == different:
        # Written, so that Spark knows how few they are before it decides whether to shuffle the texts.
        later = stored(link_alike(docs.select("doc_id", "text")).where("component_id < doc_id").select("doc_id"), "near-copies")
        return docs.join(later, "doc_id", "left_anti").select(docs.columns)
    # Written, as the numbers would change if the rows were computed again.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    groups = link_alike(rows.select("row", F.col("doc.text").alias("text")), key="row")
    named = groups.join(rows.select("row", F.col("doc.doc_id").alias("doc_id")), "row")
    first = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row"))
    several = named.groupBy("component_id").agg(first["row"].alias("first"), F.count("*").alias("size")).where("size > 1")
    later = stored(named.join(several, "component_id").where("row != first").select("row"), "near-copies")
    return rows.join(later, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str, least: int = 1) -> DataFrame:
    """Documents that hold no benchmark item; those under ``least`` characters reject only a text that is nothing else."""
    found = find_items(_packed(docs), read_table(spark, sf_dir, "benchmark"), least=least)
    return _unpacked(found.where(F.size("benchmark_items") == 0), docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` brought up to date."""
    prepare(spark)
    return _unpacked(mask_personal_data(_packed(docs)), docs.columns, n_chars=F.char_length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very text."""
    prepare(spark)
    rows = tokenized(docs, tokenizer_path(RANKS_FILE), "text", keep=[whole_text().alias("whole")])
    same = F.col("decoded") == F.encode("whole", "utf-8")
    return rows.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
