"""Prepare a text corpus for training: drop toxic documents and repeats, mix the sources, encode the rest.

Every stage takes the documents its predecessor kept and is written as Parquet
in the shared state folder before the next one reads them, so a lost executor
or a failed stage never repeats the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import documents
from streamlab.llm.line_dedup import without_repeated_lines
from streamlab.llm.mixing import with_copies
from streamlab.llm.pieces import MODEL_FILE, encode_texts
from streamlab.llm.simhash import near_duplicates
from streamlab.llm.toxicity import learn, score_texts
from streamlab.session import new_run_dir
from streamlab.sources.tables import read_table

ROW = "_corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW``, which tells rows apart whose ids repeat or are null.

    They are stored with their numbers: another scan of the same files may be
    split otherwise and would number the rows anew.
    """
    path = f"{new_run_dir(docs.sparkSession, 'numbered')}/rows"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    network = learn(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_texts(rows, network, ["row"]).where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere in the corpus; ``n_chars`` follows the text."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked: the first stored."""
    rows = _numbered(docs)
    first = near_duplicates(rows, id_col=ROW).where("id = component_id").select(F.col("id").alias(ROW))
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    rows = _numbered(docs)
    taken = with_copies(rows, id_col=ROW).where("copies > 0").select(F.col("id").alias(ROW), F.col("copies").alias("_copies"))
    mixed = rows.join(taken, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to; the model lies in ``$TOKENIZER_DIR``."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select(F.col("id").alias("doc_id"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, from the ``documents`` table to token ids."""
    folder, docs = new_run_dir(spark, "corpus"), documents(spark, data_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
