import numpy as np
import pytest

from tablework.jobs.tables import SCHEMAS
from tablework.jobs.vectors.models import (
    DIMENSIONS,
    cluster_silhouette,
    distributed_network_training,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.ml.brute_force import pairwise_silhouettes

VALID_EMBEDDINGS_SQL = """
FROM embeddings
WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
"""


def test_silhouette_scores_match_brute_force(spark, any_dir):
    vectors = run_sql(VALID_EMBEDDINGS_SQL, any_dir).to_pandas()
    clusters = pairwise_silhouettes(
        vectors.label.values, np.stack(vectors.embedding).astype(float)
    )
    mean_silhouette = sum(size * silhouette for _, size, silhouette in clusters) / len(
        vectors
    )
    assert_same_rows(
        cluster_silhouette(spark, any_dir),
        [(*cluster, mean_silhouette) for cluster in clusters],
    )


def test_network_predicts_label_for_every_valid_vector(spark, odd_dir):
    scored = distributed_network_training(spark, odd_dir, hidden=[8]).toArrow()
    assert_matches_sql(
        scored.select(["vec_id", "label"]),
        f"SELECT vec_id, label {VALID_EMBEDDINGS_SQL}",
        odd_dir,
    )
    assert set(scored["prediction"].to_pylist()) <= set(scored["label"].to_pylist())


def test_network_classifies_held_out_vectors(spark, frame, tmp_path):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(3, DIMENSIONS))
    rows = [(n, rng.normal(centroids[n % 3]).tolist(), n % 3) for n in range(300)]
    frame(SCHEMAS["embeddings"], rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    held_out = (
        distributed_network_training(spark, str(tmp_path))
        .where("split_name = 'test'")
        .toPandas()
    )
    [accuracy] = held_out.test_accuracy.unique()
    assert accuracy == pytest.approx((held_out.prediction == held_out.label).mean())
    assert accuracy > 0.95
