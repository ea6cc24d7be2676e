"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table.

Every job takes a session and the folder and returns one row per document,
page or neighbour, with digests in place of texts, tokens and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_leaks
from ledgerline.llm.lexical_search import search_documents
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.neighbours import nearest_neighbours
from ledgerline.llm.pieces import encode_pieces
from ledgerline.llm.quality import document_statistics, fit_discriminant, score_quality
from ledgerline.llm.quality_rules import judge_quality
from ledgerline.llm.repeats import remove_repeats
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.toxicity import learn_lexicon, score_toxicity
from ledgerline.llm.url_rules import judge_urls
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.session import work_root


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 per cent."""
    return near_duplicate_groups(_documents(spark, folder), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    return remove_repeats(_documents(spark, folder), length=50).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each document's token ids lie in binary files, as read back from them."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(_documents(spark, folder), path))


def piece_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(_documents(spark, folder), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")


def _fold(folds: int) -> Column:
    """Which of several folds a document is in, the same on every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the first of five folds."""
    docs = _documents(spark, folder)
    lexicon = learn_lexicon(docs, _labels(spark, folder).where(_fold(5) != 0))
    return _judged(score_toxicity(docs, lexicon), _fold(5) == 0)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the second of three folds."""
    work_root(spark)
    features = document_statistics(_documents(spark, folder)).checkpoint()
    model = fit_discriminant(features, _labels(spark, folder).where(_fold(3) != 1))
    return _judged(score_quality(features, model), _fold(3) == 1)


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few words edited."""
    return benchmark_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 100 = 0", k=10)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from web archives."""
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs are allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are kept: those too short or repetitive never, the rest by the vote of the quality rules."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_quality(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "probability")


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)
