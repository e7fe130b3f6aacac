"""Topics learned without labels agree with the labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlab.plans.sentences import sentence_topics, sort_sentences
from streamlab.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_topics_agree_with_labels(spark, data_root, tmp_path, folder):
    data, model = f"{data_root}/{folder}", str(tmp_path / "model")
    docs = read_table(spark, data, "sentences")
    topics = sentence_topics(spark, data, model).cache()
    assert topics.count() == docs.where("sentence is not null").count()
    same = (F.col("label") == F.col("topic")).cast("double")
    agree = docs.where("label is not null and trim(sentence) != ''").join(topics, "doc_id").agg(F.avg(same)).first()[0]
    assert max(agree, 1 - agree) >= 0.85
    per_text = docs.join(topics, "doc_id").groupBy(F.lower("sentence")).agg(F.countDistinct("topic").alias("n"))
    assert per_text.where("n > 1").count() == 0
    assert sort_sentences(docs, model).exceptAll(topics).count() == 0


def test_odd_sentences_get_a_topic(spark, data_root):
    data = f"{data_root}/odd"
    assert sentence_topics(spark, data).count() == read_table(spark, data, "sentences").where("sentence is not null").count()
