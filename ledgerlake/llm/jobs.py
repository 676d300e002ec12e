"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, leaks, licences, maintext, phrases, repetition, similar, subwords, suffixes, tokenfiles, toxicity, urlrules
from ledgerlake.session import run_dir
from ledgerlake.sources.tables import read_table

END_OF_TEXT = 2

#: Which sites and languages the corpus takes pages from.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once."""
    found = suffixes.remove_repeated_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return similar.similar_texts(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or slightly edited."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level tokens and of the text they decode to."""
    tokenizer = subwords.from_ranks(subwords.vocabulary_file("byte_bpe_50k.tiktoken"))
    encoded = subwords.encode(read_table(spark, folder, "documents"), tokenizer, keep=["doc_id"])
    decoded = subwords.decode(encoded, tokenizer, as_text=False)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list each document as read back from them."""
    with open(subwords.vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = run_dir(spark, "token-files")
    tokenfiles.write_tokens(read_table(spark, folder, "documents"), path, tokenizer, END_OF_TEXT)
    found = tokenfiles.read_tokens(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels stays unseen to measure accuracy."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.fit(documents, read_table(spark, folder, "labels").where(~_held_out()))
    score = F.col("toxicity")
    return toxicity.score(documents, model, keep=["doc_id"]).select(
        "doc_id", _held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, folder, "pages")
    found = maintext.main_text(pages, maintext.fit(pages), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of repetition in each document and whether it passes the quality rules."""
    return repetition.repetition(read_table(spark, folder, "documents"), keep=["doc_id"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    found = phrases.remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def licence_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that are worded like a known licence."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's URL is allowed, and by which rule."""
    return urlrules.judge_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES), keep=["page_id"])


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's byte-level tokens line up with its pieces."""
    with open(subwords.vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(subwords.vocabulary_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    documents = read_table(spark, folder, "documents")
    return alignment.align(documents, byte_level, pieces, keep=["doc_id"], digest=True).withColumnRenamed("groups", "groups_sha256")
