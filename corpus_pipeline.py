"""From raw documents to token ids: language, near-copies, repeats, benchmark leaks, encoding.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder with the other tables. :func:`run` applies them in order
and writes what each returns, so that a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import decontamination, language, minhash, pieces, repeats
from clickforge.llm.tables import table, written


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts that hold a letter and note the language that each is in.

    A clear prediction replaces the given language; an ambiguous one only fills
    a gap. Without any given language there is nothing to learn from, and
    ``lang`` stays empty.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    clear = F.when(~F.col("ambiguous"), F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce(clear, "lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies: 80 of 100 five-word shingles in common."""
    groups = minhash.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out that an earlier document has; documents of which nothing is left go."""
    found = repeats.without_repeats(docs)
    return found.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = decontamination.contaminated_words(docs, table(spark, tables_dir, "benchmark", "item_id", "text"))
    return docs.join(hits.where(F.size("hit_words") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document and the bytes that each token covers."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", first_passages),
    ("benchmark leaks", no_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the documents table."""
    docs = table(spark, tables_dir, "documents", "*")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir))
    return docs
