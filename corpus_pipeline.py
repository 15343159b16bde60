"""From raw documents to encoded training data.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
reads.  All but the last return the columns of ``documents``; ``n_chars``
follows the text where a stage changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockwatch.llm import jobs, language_id, line_quality, mixing, near_duplicates, piece_lattice
from clockwatch.llm.pieces import load_pieces
from clockwatch.llm.scratch import written

LEAST_PROBABILITY = 0.5


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def _beside_text(docs: DataFrame) -> DataFrame:
    """Rows as one column beside their text, so that a result column can't replace one of theirs."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or with no likely language; languages come from the labels.

    Null and empty texts go.  Repeated rows are judged alike.  Without any
    labelled text there is nothing to judge by, and all documents stay.
    """
    trees = language_id.train(docs, "text", "lang")
    if not trees:
        return docs
    found = language_id.add_language(_beside_text(docs), trees)
    known = (F.col("language.language") != language_id.UNDETERMINED) & (
        F.col("language.probability") >= LEAST_PROBABILITY
    )
    return found.where(known).select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are short, repetitive or lose too much text."""
    judged = line_quality.add_line_quality(_beside_text(docs), with_text=True)
    kept = judged.where(~jobs.fails_counts(F.col("quality")) & F.col("quality.kept"))
    cleaned = F.col("quality.cleaned_text").alias("text")
    return _with_length(kept.select(*[cleaned if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources reach their target weights."""
    return _with_length(mixing.mixed_documents(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return piece_lattice.encode(docs, load_pieces(jobs.tokenizer_file(jobs.PIECE_MODEL)))


STAGES = [
    ("language", keep_known_languages),
    ("line quality", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result to shared storage."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
