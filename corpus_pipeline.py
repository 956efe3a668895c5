"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, documents, folder of input tables). `run` writes the result of every stage to the
session's shared folder before the next one starts, so a lost executor never sends the run back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import mixing, packing, quality, queries, repeats, simhash
from revline.llm.storage import stored

#: A repeated passage has more words than this; strings of so many bytes are searched for.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 150


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier passes. Null and empty texts do not pass."""
    model = queries.quality_model(spark, folder)
    return docs.where(quality.score(F.col("text"), model) >= queries.GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; of several under that id, one text.

    Rows are told apart by id and text, since ids can be null or repeated. A null id comes after all others.
    """
    text_hash = F.xxhash64("text")
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text_hash.alias("text_hash"))
    groups = simhash.near_duplicate_groups(docs.select(row.alias("row"), "text"), id_column="row")
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("kept")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash"))
    found = docs.withColumn("text_hash", text_hash).join(kept, same, "left_semi")
    return found.dropDuplicates(["doc_id", "text_hash"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of more than 50 words that occur elsewhere too, and with `n_chars` of what is left.

    The search is for shorter strings, so that passages of short words are found; runs of fewer words stay.
    """
    found = repeats.remove_repeats(docs, PASSAGE_BYTES).where(F.size("spans") > 0).select(F.struct("text_key", "spans").alias("repeated"))
    joined = docs.join(found, repeats.text_key(F.col("text")) == F.col("repeated.text_key"), "left")
    cut = joined.withColumn("text", repeats.without_spans(F.col("text"), F.col("repeated.spans"), PASSAGE_WORDS))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources meet their target weights; some are left out, some come up to three times."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096 tokens."""
    return packing.pack(stored(packing.token_pieces(docs, queries.tokenizer_file()), "pieces"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed training sequences from the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
