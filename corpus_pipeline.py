"""Prepare a text corpus for training, stage by stage.

Each stage takes a session, the documents that the stage before kept and the
folder of the source tables. Its result is written to the shared folder and
read again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import without_leaks
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.pieces import encode_pieces
from ledgerline.llm.repeats import remove_repeats
from ledgerline.llm.shared_files import new_folder
from ledgerline.llm.toxicity import learn_lexicon, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that score as toxic, by a lexicon learned from the labelled ones.
    Null and empty texts stay."""
    return without_toxic(docs, learn_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose shingles agree to 80 per cent.
    Null and empty texts are nobody's duplicates and stay."""
    return without_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document has; a character cut in half goes whole.
    All documents stay, null texts as null; ``n_chars`` follows the text."""
    kept = remove_repeats(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("kept"))
    text = F.when(F.col("has_text"), F.col("kept"))
    return (docs.withColumn("has_text", F.col("text").isNotNull()).drop("text").join(kept, "doc_id")
            .withColumn("text", text)
            .withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a benchmark item of five words or more. Null and empty texts hold none and stay."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts: token ids as little-endian unsigned 32-bit integers, and the text
    they decode to. A null text is encoded as an empty one."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    out = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
