"""The text operators applied to the landed tables under a folder, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.llm import archive, languages, lines, merges, mixing, overlap, pieces, privacy, quality
from tableforge.llm.common import stored
from tableforge.session import work_root

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str = VOCABULARY) -> str:
    """A subword vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe each record as read back from the archive."""
    path = work_root(spark, "web-archive")
    archive.write_archive(table(spark, data_dir, "pages"), path)
    return archive.described(archive.read_archive(spark, path))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    docs = table(spark, data_dir, "documents")
    return privacy.personal_spans(docs, privacy.fit_spans(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    return quality.judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents, by a checksum of their id, is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = languages.fit_models(languages.training_rows(docs.where(~held_out)))
    found = languages.identify(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return pieces.token_digests(table(spark, data_dir, "documents"), vocabulary_file())


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as ``document_tokens`` for a vocabulary of lower-case words."""
    return merges.token_digests(table(spark, data_dir, "documents"), vocabulary_file(WORD_VOCABULARY))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    mix = mixing.mixed(sized, mixing.source_targets(sized, SOURCE_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that occur, exactly or but for a few edits, earlier in the corpus."""
    docs = table(spark, data_dir, "documents")
    return lines.without_repeated_lines(docs).select("doc_id", "n_removed", "text")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 percent alike."""
    return overlap.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=85)
