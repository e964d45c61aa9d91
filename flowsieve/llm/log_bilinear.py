"""A log-bilinear language model (Mnih and Hinton, 2007) over a fixed set of symbols.

The predicted vector is the position-weighted sum of the context embeddings. Its dot product with a
symbol's target embedding scores that symbol relative to its unigram probability. Training uses
noise-contrastive estimation (Mnih and Teh, 2012) to avoid normalization; scoring normalizes.
"""

import numpy as np

from flowsieve.llm.learning import Adam, scatter_add

CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
N_NOISE_SAMPLES = 32
TOKENS_PER_STEP = 1024
TOKENS_PER_BLOCK = 8192
TOKENS_PER_PRODUCT = 112


class LogBilinearModel:
    """A log-bilinear model whose methods take a symbol sequence and the positions to predict."""

    def __init__(self, unigram: np.ndarray, seed: int):
        self.unigram = unigram
        rng = np.random.default_rng(seed)
        shape = len(unigram), EMBEDDING_DIM
        self.weights = {
            "context": rng.normal(0, 0.1, shape).astype(np.float32),
            "position": np.ones((CONTEXT_SIZE, 1, EMBEDDING_DIM), np.float32),
            # Initialize to zero so that the untrained model equals the unigram model.
            "target": np.zeros(shape, np.float32),
            "bias": np.zeros((len(unigram), 1), np.float32),
        }

    @property
    def parameters(self) -> np.ndarray:
        """All weights, flattened into one vector."""
        return np.concatenate([value.ravel() for value in self.weights.values()])

    @parameters.setter
    def parameters(self, values: np.ndarray) -> None:
        for weight in self.weights.values():
            weight.flat, values = values[: weight.size], values[weight.size :]

    def log_probabilities(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability at each position, normalized over all symbols."""
        offsets = self.weights["bias"] + np.log(self.unigram, dtype=np.float32)[:, None]
        output_weights = np.hstack([self.weights["target"], offsets])
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), TOKENS_PER_BLOCK):
            batch = positions[start : start + TOKENS_PER_BLOCK]
            predicted = np.ones((len(batch), EMBEDDING_DIM + 1), np.float32)
            predicted[:, :-1] = self._predict(symbols, batch)[0]
            logits = np.einsum(
                "bd,bd->b", predicted, output_weights.take(symbols[batch], axis=0)
            )
            log_probs[start : start + len(batch)] = logits - _log_sum_exp(
                predicted, output_weights
            )
        return np.minimum(log_probs, 0)

    def gradients(
        self, symbols: np.ndarray, positions: np.ndarray, noise: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the NCE loss, sharing the `noise` samples across positions."""
        target = self.weights["target"]
        bias = self.weights["bias"][:, 0]
        predicted, context, context_vectors = self._predict(symbols, positions)
        labels = symbols[positions]
        true_vectors = target.take(labels, axis=0)
        noise_vectors = target[noise]

        def data_posterior(score: np.ndarray) -> np.ndarray:
            return 1 / (1 + len(noise) * np.exp(-score))

        d_true = (
            data_posterior(
                np.einsum("bd,bd->b", predicted, true_vectors) + bias[labels]
            )
            - 1
        )
        d_noise = data_posterior(predicted @ noise_vectors.T + bias[noise])
        d_predicted = d_true[:, None] * true_vectors + d_noise @ noise_vectors
        d_context = (d_predicted * self.weights["position"]).reshape(-1, EMBEDDING_DIM)
        d_target = np.vstack([d_true[:, None] * predicted, d_noise.T @ predicted])
        d_bias = np.concatenate([d_true, d_noise.sum(axis=0)])[:, None]
        scored_symbols = np.concatenate([labels, noise])
        n_symbols = len(target)
        return {
            "context": scatter_add(context.ravel(), d_context, n_symbols),
            "position": np.einsum("cbd,bd->cd", context_vectors, d_predicted)[:, None],
            "target": scatter_add(scored_symbols, d_target, n_symbols),
            "bias": scatter_add(scored_symbols, d_bias, n_symbols),
        }

    def learn(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        optimizer: Adam,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train for one pass over the shuffled positions, using unigram noise samples."""
        positions = rng.permutation(positions)
        starts = range(0, len(positions), TOKENS_PER_STEP)
        noise = rng.choice(
            len(self.unigram), (len(starts), N_NOISE_SAMPLES), p=self.unigram
        )
        for start, batch_noise in zip(starts, noise):
            batch = positions[start : start + TOKENS_PER_STEP]
            optimizer.step(self.gradients(symbols, batch, batch_noise), learning_rate)

    def _predict(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the predicted vectors, the context symbols and the context embeddings."""
        context = symbols[positions - np.arange(1, CONTEXT_SIZE + 1)[:, None]]
        vectors = self.weights["context"].take(context, axis=0)
        return (
            np.einsum("cbd,cd->bd", vectors, self.weights["position"][:, 0]),
            context,
            vectors,
        )


def _log_sum_exp(predicted: np.ndarray, output_weights: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each prediction's logits.

    Training keeps most results near 0, so only outliers need the numerically stable fallback.
    """
    weights_t = output_weights.T.copy()
    ones = np.ones(len(output_weights), np.float32)
    totals = np.empty(len(predicted), np.float32)
    with np.errstate(all="ignore"):
        for start in range(0, len(predicted), TOKENS_PER_PRODUCT):
            logits = predicted[start : start + TOKENS_PER_PRODUCT] @ weights_t
            totals[start : start + len(logits)] = np.exp(logits, out=logits) @ ones
        totals = np.log(totals)
    out_of_range = ~(np.abs(totals) < 50)
    totals[out_of_range] = np.logaddexp.reduce(
        predicted[out_of_range] @ weights_t, axis=1
    )
    return totals
