"""The operators of this package applied to a folder of tables.

Every job takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clockwatch.llm import (
    chat_format,
    conversation_repair,
    fingerprints,
    hidden_markov,
    language_id,
    line_quality,
    mixing,
    near_duplicates,
    piece_lattice,
    token_counts,
    token_files,
    warc,
)
from clockwatch.llm.pieces import load_pieces
from clockwatch.llm.scratch import new_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def hash_fold(key: str, folds: int) -> Column:
    """A stable fold number from an id's decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


# -- line quality ---------------------------------------------------------------

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def fails_counts(quality: Column) -> Column:
    """Whether a text is very short or made mostly of repeated passages."""
    return (quality.n_words < FEWEST_WORDS) | (
        100 * quality.n_repeat_words > MOST_REPEATED_PERCENT * quality.n_words
    )


def run_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether it survives line-first cleaning.

    Very short texts and texts made mostly of repeated passages fail before
    the line rules are asked.
    """
    judged = line_quality.add_line_quality(documents(spark, tables_dir).select("doc_id", "text"))
    q = F.col("quality")
    failed = fails_counts(q)
    return judged.select(
        "doc_id", q.n_words.alias("n_words"), q.word_chars.alias("word_chars"),
        q.n_symbols.alias("n_symbols"), q.n_dup_lines.alias("n_dup_lines"),
        q.n_repeat_words.alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & q.kept).alias("kept"), q.n_lines.alias("n_lines"),
        q.n_removed_lines.alias("n_removed_lines"), q.lost_share.alias("lost_share"),
    )


# -- language -------------------------------------------------------------------

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, tables_dir)
    held_out = hash_fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    trees = language_id.train(docs.where(~held_out), "text", "lang")
    return language_id.add_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"),
        F.col("language.probability").alias("score"), F.col("language.bits_per_byte").alias("bits_per_byte"),
    )


# -- mixing ---------------------------------------------------------------------


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document for a mix half as large again as the corpus."""
    return mixing.mix(documents(spark, tables_dir))


# -- chat -----------------------------------------------------------------------


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and digests of turns and learned text."""
    template = chat_format.ChatTemplate()
    done = chat_format.format_conversations(turns, template)
    read = done.select(
        "conv_id", "valid", F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        chat_format.read_turns(F.col("formatted"), template).alias("turns"),
        chat_format.learned_text(F.col("segments"), template).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "valid",
    )


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``ids``, with a digest of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    return conversation_repair.repair_conversations(turns, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )


# -- fingerprints ---------------------------------------------------------------


def fingerprint_edits(edits: DataFrame) -> DataFrame:
    """Compare documents with an edited version of themselves and with the next document.

    ``edits`` has ``doc_id``, ``text``, ``edited_text`` and ``next_text``.
    """
    marked = edits.select(
        "doc_id", F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.fingerprint("text").alias("fingerprint"),
        fingerprints.fingerprint("edited_text").alias("edited_fingerprint"),
        fingerprints.fingerprint("next_text").alias("next_fingerprint"),
    )
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


# -- token files ----------------------------------------------------------------

WORD_TOKENIZER, WORD_TOKENIZER_END = "word_bpe_49k.json", 1


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files and summarise what reading them gives.

    The files go to a new folder under the session's checkpoint folder.
    """
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    path = new_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer, WORD_TOKENIZER_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


# -- near duplicates ------------------------------------------------------------


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir))


# -- pieces ---------------------------------------------------------------------

PIECE_MODEL = "piece_bpe_32k.model"


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens and characters every document has."""
    pieces = load_pieces(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.add_token_count(docs, pieces).select(
        "doc_id", "n_tokens", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars")
    )


def run_piece_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    pieces = load_pieces(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = piece_lattice.encode(documents(spark, tables_dir).select("doc_id", "text"), pieces)
    return piece_lattice.decode(encoded, pieces).select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


# -- language-model scores --------------------------------------------------------

SCORE_FOLDS, SCORE_HELD_OUT = 5, 1


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under models of four fifths of them."""
    held_out = hash_fold("doc_id", SCORE_FOLDS) == SCORE_HELD_OUT
    scores = hidden_markov.score(documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


# -- web archives -------------------------------------------------------------------

CRAWL_TIME = "2026-06-01T00:00:00Z"


def run_page_archives(spark: SparkSession, tables_dir: str, captured_at: str = CRAWL_TIME) -> DataFrame:
    """Write every page to WARC archives and list what the index of the archives holds.

    The archives go to a new folder under the session's checkpoint folder.
    Pages carry no capture time of their own, so all get that of the crawl.
    """
    path = new_folder(spark, "page-archives")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, captured_at)
    return warc.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key"
    )
