"""Text feature jobs over the labelled ``sentences``.

* :func:`sentence_tokens` splits each sentence into lower-cased tokens.
* :func:`hashed_term_counts` folds token counts into 20 hash buckets.
* :func:`idf_weights` fits the inverse document frequency of each bucket and
  can save it (:func:`save_idf`); :func:`weight_documents` weights new
  documents with the saved weights.
* :func:`tfidf_features` weights every document's buckets.
* :func:`sentence_keywords` ranks each sentence's own terms.
* :func:`tfidf_label_classifier` learns the label from the weights with a
  logistic regression and predicts a label for every sentence; with a model
  path it saves the model, which :func:`score_sentences` applies to new ones.
* :func:`sentence_topics` sorts sentences into two topics by their words
  alone; :func:`sort_sentences` sorts new ones by the saved topics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, CountVectorizer, IDFModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.tokens import nonempty
from streamlab.operators import text
from streamlab.operators.aggregates import top_k_per_group
from streamlab.session import new_run_dir
from streamlab.sources.tables import read_table


def sentence_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences with a text, with their tokens."""
    return text.tokenize(read_table(spark, data_dir, "sentences"))


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of every sentence that has a text."""
    return sentence_docs(spark, data_dir).select("doc_id", "tokens")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence and hash bucket (of 20), the number of its tokens there."""
    return text.hashed_term_counts(sentence_docs(spark, data_dir).select("doc_id", "tokens"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket, also those no document reaches."""
    model = text.fit_idf(sentence_docs(spark, data_dir).select("doc_id", "tokens"))
    return text.idf_table(spark, model)


def save_idf(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the weights and save them; ``IDFModel.load(path)`` weights new documents later."""
    text.fit_idf(sentence_docs(spark, data_dir).select("doc_id", "tokens")).write().save(path)


def weight_documents(docs: DataFrame, idf_path: str, id_col: str = "doc_id", text_col: str = "sentence") -> DataFrame:
    """``id, bucket, weight`` rows for new documents, with weights saved by :func:`save_idf`."""
    model = IDFModel.load(idf_path)
    tokens = text.tokenize(docs, text_col).select(id_col, "tokens")
    return text.vector_rows(text.tfidf_vectors(tokens, model), [id_col], "tfidf", "weight")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, label, bucket, weight`` for every bucket a document's terms reach."""
    docs = sentence_docs(spark, data_dir).select("doc_id", "label", "tokens")
    model = text.fit_idf(docs)
    vectors = text.tfidf_vectors(docs, model)
    return text.vector_rows(vectors, ["doc_id", "label"], "tfidf", "weight")


def sentence_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five terms of each sentence with the largest TF-IDF weight over the real vocabulary.

    Terms are counted per sentence before they meet the table of document
    frequencies, which has one row per term.  Weights equal to 9 decimals
    rank by term.
    """
    docs = sentence_docs(spark, data_dir)
    counts = docs.select("doc_id", F.explode(nonempty("tokens")).alias("term")).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    sentences_with = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.col("tf") * F.log((F.lit(docs.count()) + 1) / (F.col("df") + 1))
    weighted = counts.join(sentences_with, "term").select("doc_id", "term", weight.alias("weight"))
    ranked = top_k_per_group(weighted, ["doc_id"], [F.desc(F.round("weight", 9)), F.asc("term")], 5)
    return ranked.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "weight")


def label_pipeline(max_iter: int = 100) -> Pipeline:
    """Hashed counts, IDF weights and a logistic regression on them."""
    return Pipeline(
        stages=[
            text.hashing_tf(),
            IDF(inputCol="tf", outputCol="features", minDocFreq=0),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0),
        ]
    )


def fit_label_model(docs: DataFrame) -> PipelineModel:
    """Fit the pipeline; IDF sees every document with a text, the regression only labelled ones.

    The IDF stage is fitted on all documents first, then the regression on the
    labelled documents' weights, so unlabelled text still shapes the weights.
    """
    pipeline = label_pipeline()
    hashing, idf, lr = pipeline.getStages()
    tf = hashing.transform(docs)
    idf_model = idf.fit(tf)
    labelled = idf_model.transform(tf.where(F.col("label").isNotNull()))
    lr_model = lr.fit(labelled)
    return PipelineModel(stages=[hashing, idf_model, lr_model])


def tfidf_label_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``doc_id, prediction, probability`` for every sentence, from a model fitted on the labelled ones.

    With ``model_path`` the fitted model is saved there (a new folder) for
    later scoring.
    """
    docs = sentence_docs(spark, data_dir).select("doc_id", "label", "tokens")
    model = fit_label_model(docs)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(docs)
    return scored.select(
        "doc_id",
        F.col("prediction").cast("double"),
        vector_to_array(F.col("probability")).getItem(1).alias("probability"),
    )


def score_sentences(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "sentence") -> DataFrame:
    """``id, prediction, probability`` for new sentences from a model saved by :func:`tfidf_label_classifier`."""
    model = PipelineModel.load(model_path)
    scored = model.transform(text.tokenize(docs, text_col).select(id_col, "tokens"))
    return scored.select(
        id_col,
        F.col("prediction").cast("double"),
        vector_to_array(F.col("probability")).getItem(1).alias("probability"),
    )


TOPIC_TERMS = 1000


def topic_pipeline(terms: int = TOPIC_TERMS) -> Pipeline:
    """Two topics along the direction in which the use of the most frequent terms differs most.

    Clusters of the weights themselves often set a few odd sentences apart
    from all others, depending on where they start; along one direction they
    do not.  The fit keeps a square matrix of ``terms``, whatever the number of
    sentences.
    """
    return Pipeline(
        stages=[
            CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=terms, binary=True),
            IDF(inputCol="tf", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="normal"),
            PCA(k=1, inputCol="normal", outputCol="direction"),
            KMeans(k=2, seed=1, featuresCol="direction", predictionCol="topic"),
        ]
    )


def _with_terms(docs: DataFrame, text_col: str = "sentence") -> DataFrame:
    return text.tokenize(docs, text_col).withColumn("terms", nonempty("tokens"))


def sentence_topics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``doc_id, topic`` (0 or 1) for every sentence with a text, learned from the terms of all of them, not from labels.

    The topics are saved in ``model_path``, by default a new folder for this
    run.  Sentences without a term all get the same topic.
    """
    path = model_path or f"{new_run_dir(spark, 'topics')}/model"
    docs = read_table(spark, data_dir, "sentences")
    topic_pipeline().fit(_with_terms(docs).select("terms").where(F.size("terms") > 0)).write().save(path)
    return sort_sentences(docs, path)


def sort_sentences(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "sentence") -> DataFrame:
    """``id, topic`` of new sentences by topics saved before."""
    return PipelineModel.load(model_path).transform(_with_terms(docs, text_col).select(id_col, "terms")).select(id_col, "topic")


_TOKENS_SQL = r"""
WITH docs AS (
  SELECT doc_id, label, lower(sentence) AS s FROM sentences WHERE sentence IS NOT NULL
),
toks AS (
  SELECT doc_id, label,
         CASE WHEN s = '' THEN ['']
              WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens
  FROM docs
)
"""

SENTENCE_TOKENS_SQL = _TOKENS_SQL + "SELECT doc_id, tokens FROM toks"

SENTENCE_KEYWORDS_SQL = r"""
WITH docs AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(sentence), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS terms FROM sentences WHERE sentence IS NOT NULL),
counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM docs) GROUP BY ALL),
frequency AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
weighted AS (SELECT doc_id, term, tf * ln(((SELECT count(*) FROM docs) + 1) / (df + 1)) AS weight FROM counts JOIN frequency USING (term))
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank, term, weight
FROM weighted QUALIFY rank <= 5
"""
