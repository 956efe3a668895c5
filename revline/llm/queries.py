"""Queries that run the corpus operators on whole tables: functions of (spark, folder of input tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.llm import line_dedup, main_text, mixing, neighbours, packing, quality, repeats, search, simhash, spelling, token_alignment, url_filter
from revline.llm.storage import stored

GOOD_SCORE = 0.7
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches for every twentieth document, whose whole text is the query."""
    return search.search(table(spark, folder, "documents"), F.col("doc_id") % 20 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector of the table."""
    return neighbours.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes that occur elsewhere too, what is left, and its digest."""
    docs = table(spark, folder, "documents")
    found = repeats.remove_repeats(docs).select(
        "text_key", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    return docs.select("doc_id", repeats.text_key(F.col("text")).alias("text_key")).join(found, "text_key").drop("text_key")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, folder: str):
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit(table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    scored = table(spark, folder, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality.score(F.col("text"), quality_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled under the list of blocked and allowed sites."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens, with a digest of its ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(pieces, "pieces"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1 in turn."""
    return mixing.plan_mix(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document an earlier one holds too, and a digest of the text without them."""
    marked = line_dedup.mark_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    text = line_dedup.kept_text(F.col("text"), F.col("lines.keep"))
    return marked.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                         F.sha2(text, 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups they form."""
    found = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                         tokenizer_file("piece_bpe_32k.model"))
    digest = F.coalesce(F.sha2("groups", 256), F.lit(""))
    return found.withColumn("groups_sha256", digest).drop("groups")


def with_typing_errors(doc_id: Column, run: Column) -> Column:
    """The run without one letter in one of 31 cases, chosen by a checksum of document and run."""
    check = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run))
    gap = (check % F.length(run)).cast("int")
    return F.when(check % 31 == 0, F.concat(F.substring(run, F.lit(1), gap), F.substring(run, gap + 2, F.length(run)))).otherwise(run)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every longer word that documents use twice or more, after some runs have lost a letter."""
    runs = table(spark, folder, "documents").select("doc_id", F.explode(spelling.word_runs(F.col("text"))).alias("run"))
    words = runs.select(with_typing_errors(F.col("doc_id"), F.col("run")).alias("word")).where(F.length("word") >= 7)
    counted = stored(words.groupBy("word").agg(F.count("*").alias("n")).where("n >= 2"), "words")
    return spelling.group_variants(counted).select("word", "form", "root", "n", "n_near", "form_n")
