import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from latebird.llm import jobs
from latebird.llm.hinge import fit_hinge
from latebird.llm.quality import drop_low_quality, fit_quality_model, score_quality
from latebird.llm.tables import read_corpus_table
from tests.llm.corpus import (
    by_id,
    make_documents,
    random_text,
    read_table_rows,
    with_edge_case_rows,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def make_low_quality_text(text):
    # Synthetic low-quality text for the tests.
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def scored(spark, medium_data):
    return by_id(jobs.quality_scores(spark, medium_data))


def test_held_out_recall_is_high_for_both_classes(scored, medium_data):
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    test_rows = [
        row
        for row in read_table_rows(medium_data, "labels")
        if scored[row["doc_id"]][0]
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]][2] for row in test_rows if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, scored, medium_data, tmp_path):
    held_out = col("doc_id").isin([doc_id for doc_id, row in scored.items() if row[0]])
    flipped = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = read_corpus_table(spark, medium_data, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus_table(spark, medium_data, "documents").repartition(3)
    rescored = by_id(score_quality(docs, jobs.train_quality_model(docs, str(tmp_path))))
    assert all(
        rescored[doc_id][0] == pytest.approx(row[1]) for doc_id, row in scored.items()
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    texts = {
        n: random_text(n, 60) if n % 3 else make_low_quality_text(random_text(n, 60))
        for n in range(90)
    }
    labels = [(n, int(n % 3 > 0)) for n in texts] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (999, 0),
    ]
    long_text = random_text(0, 40_000)
    texts |= {
        100: None,
        101: "",
        102: long_text,
        103: f"{long_text} {make_low_quality_text(long_text)}",
        104: random_text(500, 60),
    }
    docs = make_documents(spark, with_edge_case_rows(texts))
    model = fit_quality_model(docs, make_labels(spark, labels), max_fit_rows=70)
    scores = {
        doc_id: row[0] for doc_id, row in by_id(score_quality(docs, model)).items()
    }
    assert set(scores) == set(texts) and 0 <= scores[100] == scores[101] <= 1
    assert scores[103] < scores[102] and scores[104] > 0.7 > scores[0]
    filtered = drop_low_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert set(by_id(filtered)) == {
        doc_id for doc_id, score in scores.items() if score >= 0.7
    }


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = make_documents(spark, {1: "some text", 2: None})
    model = fit_quality_model(docs, make_labels(spark, known))
    assert by_id(score_quality(docs, model)) == {1: (score,), 2: (score,)}
    assert score_quality(docs.limit(0), model).collect() == []


def test_dual_descent_reaches_the_primal_minimum():
    rng = np.random.default_rng(0)
    mask = rng.random((200, 12)) < 0.4
    scales = rng.normal(size=12)
    labels = np.sign(mask @ scales + rng.normal(size=200))
    features = mask * scales
    features = np.c_[
        features / np.linalg.norm(features, axis=1, keepdims=True).clip(1e-9),
        np.ones(200),
    ]

    def objective(w):
        return w @ w / 2 + np.maximum(1 - labels * (features @ w), 0).sum()

    w_ref = np.zeros(13)
    for step in range(1, 20_000):
        w_ref -= (
            w_ref - (labels * (labels * (features @ w_ref) < 1)) @ features
        ) / step
    weights, bias = fit_hinge(
        [np.flatnonzero(row) for row in mask], scales, labels, 1.0
    )
    assert objective(np.r_[weights, bias]) <= 1.01 * objective(w_ref)
