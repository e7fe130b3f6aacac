"""Hashed term features of documents: term counts, inverse document frequency, TF-IDF.

Terms are hashed into a fixed number of buckets with Spark ML's
``HashingTF``, which applies MurmurHash3 (x86, 32-bit, seed 42) to a term's
UTF-8 bytes and takes the non-negative remainder.  Vectors stay inside the
JVM; the row forms below turn them into ``(doc, bucket, value)`` rows with
``vector_to_array`` and ``posexplode``, which is cheap because the number of
buckets is small and fixed.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.tokens import whitespace_tokens

NUM_BUCKETS = 20


def tokenize(docs: DataFrame, text_col: str = "sentence", out_col: str = "tokens") -> DataFrame:
    """Documents with a non-null text and their lower-cased whitespace tokens."""
    return docs.where(F.col(text_col).isNotNull()).withColumn(out_col, whitespace_tokens(F.col(text_col)))


def hashing_tf(num_buckets: int = NUM_BUCKETS, tokens_col: str = "tokens", out_col: str = "tf") -> HashingTF:
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=num_buckets)


def vector_rows(df: DataFrame, id_cols: list[str], vector_col: str, value_col: str, cast: str = "double", count_col: str = "tf") -> DataFrame:
    """One row per id and bucket that has a term: ``bucket`` and ``value_col``, which may be 0.

    ``count_col`` is the vector of term counts that says which buckets have terms.
    """
    both = F.arrays_zip(vector_to_array(F.col(vector_col)).alias("value"), vector_to_array(F.col(count_col)).alias("n"))
    rows = df.select(*id_cols, F.posexplode(both).alias("bucket", "_v")).where(F.col("_v.n") != 0)
    return rows.select(*id_cols, F.col("bucket").cast("int"), F.col("_v.value").cast(cast).alias(value_col))


def hashed_term_counts(tokens: DataFrame, id_col: str = "doc_id", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Per document and bucket with at least one token: ``tf``, the number of its tokens there."""
    tf = hashing_tf(num_buckets).transform(tokens)
    return vector_rows(tf, [id_col], "tf", "tf", "bigint")


def fit_idf(tokens: DataFrame, num_buckets: int = NUM_BUCKETS) -> IDFModel:
    """Fit ``ln((N + 1) / (df + 1))`` per bucket over the documents (one distributed aggregate)."""
    tf = hashing_tf(num_buckets).transform(tokens)
    return IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0).fit(tf)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """The fitted weights as rows ``bucket, doc_freq, idf``, one per bucket (a fixed, small number)."""
    rows = [(i, int(d), float(w)) for i, (d, w) in enumerate(zip(model.docFreq, model.idf.toArray()))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def tfidf_vectors(tokens: DataFrame, model: IDFModel, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Documents with ``tfidf``: counts times weights, not normalised."""
    return model.transform(hashing_tf(num_buckets).transform(tokens))
