"""The corpus pipeline: from raw documents to the tokens of a clean, deduplicated corpus.

Each stage reads what the one before kept. All but the last return the columns of the
``documents`` table: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import leaks, phrases, similar, subwords, toxicity
from ledgerlake.llm.texts import stored
from ledgerlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each class of near copies."""
    classes = similar.similar_texts(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which nothing is left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = phrases.remove_repeated_passages(docs, keep=others)
    count = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return (
        found.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", count).select(*docs.columns)
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; one short enough to be an ordinary phrase is no reason to drop a text."""
    found = leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), min_letters=leaks.MIN_LETTERS)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids with the characters they begin in, checked by decoding."""
    tokenizer = subwords.from_ranks(subwords.vocabulary_file("byte_bpe_50k.tiktoken"))
    encoded = subwords.encode(docs.withColumn("bytes", F.sha2("text", 256)), tokenizer, keep=["doc_id", "bytes"], offsets=True)
    decoded = subwords.decode(encoded, tokenizer, as_text=False)
    same = F.coalesce(F.col("bytes"), F.sha2(F.lit(""), 256)) == F.sha2("decoded", 256)
    return decoded.select("doc_id", "ids", "starts", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
