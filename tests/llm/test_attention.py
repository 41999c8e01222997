import numpy as np
import pytest

from tablework.llm.attention import PADDING, Adam, Network, ForwardPass, Shape

SHAPE = Shape(width=8, overlap=3, stride=5, n_classes=4)


@pytest.fixture
def network():
    network = Network.initial(SHAPE, np.ones(SHAPE.n_symbols), seed=0)
    network.weights += np.random.default_rng(1).normal(0, 0.3, len(network.weights))
    return network


def random_windows(n_windows: int) -> np.ndarray:
    return np.random.default_rng(2).integers(
        SHAPE.n_symbols, size=(n_windows, 9), dtype=np.int16
    )


def test_windows_target_each_token_once_with_correct_context():
    sequences = [list(range(length)) for length in (0, 4, 5, 13)]
    windows, offsets = SHAPE.windows(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), boundary=15
    )
    for sequence, sequence_windows in zip(sequences, np.split(windows, offsets[1:-1])):
        targets = sequence_windows[:, -SHAPE.stride :].ravel()
        assert targets[targets != PADDING].tolist() == [*sequence, 15]
        assert (sequence_windows[0, :4] == 15).all() and (
            sequence_windows[1:, :4] == sequence_windows[:-1, -4:]
        ).all()


def test_next_token_probabilities_sum_to_one(network):
    windows = random_windows(1).repeat(SHAPE.n_symbols, axis=0)
    windows[:, -1] = np.arange(SHAPE.n_symbols)
    assert np.exp(
        ForwardPass(network, windows).log_probabilities()[:, -1]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_attention_is_causal(network):
    windows = random_windows(1).repeat(3, axis=0)
    windows[1, 7:] ^= 1
    windows[2, 2] ^= 1
    original, later_changed, earlier_changed = ForwardPass(
        network, windows
    ).log_probabilities()[:, :3]
    assert later_changed == pytest.approx(
        original, abs=1e-6
    ) and earlier_changed != pytest.approx(original, abs=1e-3)


def test_gradient_matches_finite_differences(network):
    windows = random_windows(6)
    windows[-1, -2:] = PADDING

    def compute_loss(weights):
        return (
            -ForwardPass(Network(SHAPE, weights), windows)
            .log_probabilities()
            .sum(dtype=float)
        )

    deltas = 0.01 * np.eye(len(network.weights), dtype=np.float32)
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 0.02
        for delta in deltas
    ]
    assert ForwardPass(network, windows).gradient() == pytest.approx(
        expected, abs=0.005
    )


def test_leaf_probabilities_sum_to_one_and_gradient_matches_finite_differences():
    shape = SHAPE.holding(24)
    rng = np.random.default_rng(3)
    weights = rng.normal(0, 0.3, len(Network(shape).weights)).astype(np.float32)
    windows = rng.integers(24, size=(1, 9)).repeat(24, axis=0)
    windows[:, -1] = np.arange(24)
    assert np.exp(
        ForwardPass(Network(shape, weights), windows).log_probabilities()[:, -1]
    ).sum() == pytest.approx(1, abs=1e-5)

    windows = rng.integers(24, size=(6, 9))
    windows[-1, -2:] = PADDING

    def compute_loss(delta):
        return (
            -ForwardPass(Network(shape, weights + delta), windows)
            .log_probabilities()
            .sum(dtype=float)
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(len(weights), dtype=np.float32)
    ]
    assert ForwardPass(Network(shape, weights), windows).gradient() == pytest.approx(
        expected, abs=0.005
    )


def test_windows_store_large_token_ids_without_overflow():
    windows, _ = SHAPE.windows(np.array([50_000]), np.array([0, 1]), boundary=70_000)
    assert windows[0, 4:6].tolist() == [50_000, 70_000]


def test_attention_learns_to_copy_token_three_positions_back():
    rng = np.random.default_rng(0)
    network = Network.initial(SHAPE, np.ones(SHAPE.n_symbols), seed=0)
    optimizer = Adam(network, learning_rate=0.03)
    *train_batches, test_batch = (
        np.tile(rng.integers(16, size=(64, 3), dtype=np.int16), 3) for _ in range(400)
    )
    for batch in train_batches:
        optimizer.step(batch)
    assert np.exp(ForwardPass(network, test_batch).log_probabilities().mean()) > 0.9
