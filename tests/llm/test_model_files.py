import numpy as np
import pyarrow as pa
import pytest

from ridetally.llm.boosting import FREE, RISING, Forest, fit_forest
from ridetally.llm.byte_network import ByteNetwork, Chunks
from ridetally.llm.markov import RandomnessModel
from ridetally.llm.model_files import load_model, save_model
from ridetally.llm.quality_classifier import fit_quality_network
from tests.llm.corpus import documents, prose
from tests.support import frame


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, f"{tmp_path}/models/model.json")
        return load_model(spark, type(model), f"{tmp_path}/models/model.json")

    return save_and_load


def test_network_round_trip_preserves_scores(reloaded):
    texts = [prose(1, 40), prose(2, 40).upper()]
    labels = frame("doc_id bigint, quality int", [(0, 1), (1, 0)])
    network = fit_quality_network(documents(texts), labels, steps=5)
    scores = network.probabilities(Chunks.of(pa.array(texts)))
    assert scores[0] != scores[1]
    assert np.array_equal(
        reloaded(network).probabilities(Chunks.of(pa.array(texts))), scores
    )


def test_forest_round_trip_preserves_probabilities(reloaded):
    features = np.random.default_rng(0).random((300, 2))
    forest = fit_forest(
        features, (features.sum(axis=1) > 1) * 1.0, np.array([RISING, FREE])
    )
    assert np.array_equal(
        reloaded(forest).probabilities(features), forest.probabilities(features)
    )


def test_markov_model_round_trip_preserves_log_likelihood_ratios(reloaded):
    # The key is synthetic test data.
    tokens = ["read_next_line", "q7Zx0PkW3v"]
    samples = frame("token string, is_random boolean", zip(tokens, [False, True]))
    model = RandomnessModel.fit(samples)
    expected = model.log_likelihood_ratios(tokens)
    assert np.array_equal(reloaded(model).log_likelihood_ratios(tokens), expected)


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    network = ByteNetwork.untrained(np.random.default_rng(0))
    path = f"{tmp_path}/model.json"
    save_model(spark, network, path)
    with pytest.raises(FileExistsError):
        save_model(spark, network, path)
    with pytest.raises(ValueError, match="holds a ByteNetwork"):
        load_model(spark, Forest, path)
