import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from flatworth.llm import queries
from flatworth.llm.quality_features import FeatureSpace
from flatworth.llm.quality_model import (
    QualityModel,
    TrainingSettings,
    _build_training_examples,
)
from flatworth.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    create_edge_case_documents,
    prose,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def make_random_model():
    rng = np.random.default_rng(0)
    space = FeatureSpace(word_buckets=64, metadata_buckets=2)
    return QualityModel(
        space,
        (),
        0.3,
        rng.normal(0, 0.2, space.size),
        rng.normal(0, 0.2, (3, space.size)),
    )


def test_linear_time_score_matches_explicit_pairwise_sum():
    model = make_random_model()
    texts = [(text or "").encode() for text in (*EDGE_CASE_TEXTS, prose(1))]
    offsets, features, values = model.space.encode(
        texts, np.tile([-3, 4, 5], (len(texts), 1))
    )
    for log_odds, start, end in zip(
        model.log_odds(offsets, features, values), offsets, offsets[1:], strict=False
    ):
        row = dict(zip(features[start:end], values[start:end]))
        assert list(row) == sorted(features[start:end])
        interaction_sum = sum(
            model.factors[:, i] @ model.factors[:, j] * row[i] * row[j]
            for i, j in combinations(row, 2)
        )
        assert log_odds == pytest.approx(
            0.3 + sum(model.weights[i] * x for i, x in row.items()) + interaction_sum
        )


def test_holdout_recall_is_high_for_both_classes(spark, medium_dir):
    rows = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = collect_by_id(queries.read(spark, medium_dir, "labels"))
    assert len(rows) == 1000
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    for quality in (0, 1):
        holdout_ids = [
            i
            for i, row in labels.items()
            if row.quality == quality and rows[i].held_out
        ]
        assert np.mean([rows[i].predicted == quality for i in holdout_ids]) >= 0.9


def test_learns_interaction_between_words_and_metadata(spark):
    rng = random.Random(2)
    cases = [
        (rng.choice(["left", "right"]), rng.choice(["a", "b"])) for _ in range(400)
    ]
    texts = [f"{word} " * 9 + prose(i, 1) for i, (word, _) in enumerate(cases)]
    docs_df = documents(spark, texts, sources=[source for _, source in cases])
    labels = [int((word == "left") != (source == "a")) for word, source in cases]
    metadata = {"source": col("source")}
    training = TrainingSettings(
        FeatureSpace(word_buckets=256), iterations=60, step_size=0.1, tasks=2
    )
    model = QualityModel.fit(
        docs_df,
        create_local_df(spark, enumerate(labels[:300]), LABEL_SCHEMA),
        metadata,
        training,
    )
    rows = collect_by_id(model.score(docs_df, metadata))
    assert np.mean([rows[i].predicted == labels[i] for i in range(300, 400)]) >= 0.95
    with pytest.raises(ValueError, match="source"):
        model.score(docs_df)


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark):
    labels = [(i, i % 2) for i in range(1000)] + [
        (0, 1),
        (1, 1),
        (None, 1),
        (1000, None),
        (1001, 7),
    ]
    docs_df = documents(spark, ["text"] * 1002)
    labels_df = create_local_df(spark, labels, LABEL_SCHEMA)
    assert (
        _build_training_examples(docs_df, labels_df, {}, TrainingSettings()).count()
        == 999
    )
    assert (
        60
        < _build_training_examples(
            docs_df, labels_df, {}, TrainingSettings(max_rows=100)
        ).count()
        < 140
    )


def test_reloaded_model_scores_edge_case_documents_identically(spark, tmp_path):
    docs_df = add_conflicting_columns(create_edge_case_documents(spark))
    labels_df = create_local_df(
        spark, [(i, int(i >= 8)) for i in range(21)], LABEL_SCHEMA
    )
    model = QualityModel.fit(
        docs_df, labels_df, training=TrainingSettings(iterations=3, tasks=2)
    )
    model.save(spark, str(tmp_path / "model"))
    rows, reloaded_rows = (
        m.score(docs_df).collect()
        for m in (model, QualityModel.load(spark, str(tmp_path / "model")))
    )
    assert len(rows) == 14 and rows == reloaded_rows
    assert all(0 <= row.score <= 1 for row in rows)
    assert_extra_columns_preserved(rows, replaced=("score",))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, ["a", None])
    model = QualityModel.fit(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [score] * 2
    )
    assert model.score(documents(spark, [])).collect() == []
