"""A small neural network that predicts a masked token from its left and right context."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Marks positions with nothing to predict, such as the padding between documents.
NO_TARGET = -1

_STRIP, _STRIPS_PER_STEP = 60, 32
# Batch sizes for positions and their logits, chosen to fit in the CPU cache.
_SORTED_AT_ONCE = 1 << 17
_SCORES_AT_ONCE = 200_000


class Network(NamedTuple):
    """Embeddings of ``reach`` tokens on each side, a ReLU hidden layer and a hierarchical softmax.

    Both softmax levels take the hidden layer as input: the first predicts a class, the second an
    outcome within it. ``class_sizes`` gives the number of outcomes per class (one by default).
    Targets are outcome indices, numbered consecutively by class.

    This defines only the architecture. The weights are one flat vector, so they are easy to average.
    """

    symbols: int
    classes: int
    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    class_sizes: tuple[int, ...] = ()

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return small random weights, with output biases initialized from outcome frequencies."""
        size = sum(map(math.prod, self._shapes()))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        *_, class_bias, _, outcome_bias = self._layers(weights)
        classes = self._outcome_classes()
        class_counts = np.bincount(classes, counts, self.classes) + 1
        class_bias[:, 0] = np.log(class_counts / class_counts.sum())
        outcome_bias[:, 0] = np.log((counts + 1) / class_counts[classes])
        return weights

    def log_probabilities(
        self, weights: np.ndarray, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability. Input needs ``reach`` padding tokens at each end."""
        embed_w, hidden_w, hidden_bias, class_w, class_bias, outcome_w, outcome_bias = (
            self._layers(weights)
        )
        embeddings = embed_w.T.copy()
        class_bias = self._barring_empty(class_bias)
        offsets = np.array(self._offsets())[:, None] - self.reach
        log_probs = np.zeros(len(targets), np.float32)
        for class_id, outcomes, positions in self._batches_by_class(targets):
            context = embeddings.take(symbols.take(positions + offsets).T, axis=0)
            hidden = _relu_layer(
                hidden_w, hidden_bias, context.reshape(len(positions), -1).T
            )
            batch_log_probs = _log_softmax_at(
                _compute_logits(class_w, class_bias, hidden), class_id
            )
            if outcomes.stop - outcomes.start > 1:
                logits = _compute_logits(
                    outcome_w[outcomes], outcome_bias[outcomes], hidden
                )
                batch_log_probs += _log_softmax_at(
                    logits, targets[positions] - outcomes.start
                )
            log_probs[positions] = batch_log_probs
        return log_probs

    def gradient(
        self, weights: np.ndarray, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of a sequence's targets."""
        gradient, targets = (
            np.zeros(len(weights), weights.dtype),
            targets[self.reach : -self.reach],
        )
        embed_w, hidden_w, hidden_bias, class_w, class_bias, *outcome_params = (
            self._layers(weights)
        )
        grads = self._layers(gradient)
        (
            embed_w_grad,
            hidden_w_grad,
            hidden_bias_grad,
            class_w_grad,
            class_bias_grad,
            *outcome_grads,
        ) = grads
        loss_weights = (targets != NO_TARGET).astype(weights.dtype)
        loss_weights /= max(1, loss_weights.sum())

        # The context, hidden activations and class logits have one column per masked position.
        embedded = embed_w.take(symbols, axis=1)
        context = np.concatenate(
            [embedded[:, start : start + len(targets)] for start in self._offsets()]
        )
        hidden = _relu_layer(hidden_w, hidden_bias, context)
        logits = _compute_logits(class_w, self._barring_empty(class_bias), hidden)
        target_indices = self._outcome_classes()[targets] * len(targets) + np.arange(
            len(targets)
        )
        logits_grad = _cross_entropy_gradient(logits, target_indices, loss_weights)
        class_w_grad[:], class_bias_grad[:, 0] = (
            logits_grad @ hidden.T,
            logits_grad.sum(axis=1),
        )

        hidden_grad = class_w.T @ logits_grad
        hidden_grad += self._second_level_errors(
            outcome_params, outcome_grads, hidden, targets, loss_weights.max()
        )
        hidden_grad *= hidden > 0
        hidden_w_grad[:], hidden_bias_grad[:, 0] = (
            hidden_grad @ context.T,
            hidden_grad.sum(axis=1),
        )

        context_grad = np.matmul(hidden_w.T, hidden_grad, out=context)
        grad_by_offset = context_grad.reshape(-1, self.embedding, len(targets))
        grad_by_position = np.zeros((self.embedding, len(symbols)), weights.dtype)
        for offset, offset_grad in zip(self._offsets(), grad_by_offset):
            grad_by_position[:, offset : offset + len(targets)] += offset_grad
        for symbol_grad, position_grad in zip(embed_w_grad, grad_by_position):
            symbol_grad[:] = np.bincount(symbols, position_grad, self.symbols)
        return gradient

    def _second_level_errors(
        self,
        params: Sequence[np.ndarray],
        grads: Sequence[np.ndarray],
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_weight: np.floating,
    ) -> np.ndarray:
        """Backpropagate the within-class softmax to the hidden layer, filling ``grads`` in place."""
        (outcome_w, bias), (outcome_w_grad, bias_grad) = params, grads
        order = targets.argsort()
        class_offsets = self._borders()
        positions = np.arange(len(targets))
        states = hidden.T.take(order, axis=0)
        targets = targets[order]
        batch_offsets = targets.searchsorted(class_offsets)
        batch_sizes = batch_offsets[1:] - batch_offsets[:-1]
        base_indices = class_offsets[:-1] * batch_sizes + batch_offsets[:-1]
        target_indices = positions.copy()
        target_indices[batch_offsets[0] :] += targets[
            batch_offsets[0] :
        ] * batch_sizes.repeat(batch_sizes) - base_indices.repeat(batch_sizes)

        states_grad = np.zeros(states.shape, states.dtype)
        for (low, high), (start, end) in zip(
            pairwise(class_offsets.tolist()), pairwise(batch_offsets.tolist())
        ):
            if high - low > 1 and end > start:
                batch_w = outcome_w[low:high]
                batch_states = states[start:end]
                logits = _compute_logits(batch_w, bias[low:high], batch_states.T)
                logits_grad = _cross_entropy_gradient(
                    logits, target_indices[start:end], loss_weight
                )
                np.matmul(logits_grad.T, batch_w, out=states_grad[start:end])
                np.matmul(logits_grad, batch_states, out=outcome_w_grad[low:high])
                np.add.reduce(logits_grad, axis=1, out=bias_grad[low:high, 0])
        inverse_order = np.empty_like(order)
        inverse_order[order] = positions
        return states_grad.take(inverse_order, axis=0).T

    def _batches_by_class(
        self, targets: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield (class id, outcome slice, positions) batches for all positions with a target."""
        class_offsets = self._borders().tolist()
        end = len(targets) - self.reach
        for start in range(self.reach, end, _SORTED_AT_ONCE):
            chunk = targets[start : min(start + _SORTED_AT_ONCE, end)]
            # Downcast because NumPy uses radix sort for narrow integer types.
            order = chunk.astype(np.min_scalar_type(-class_offsets[-1])).argsort(
                kind="stable"
            )
            _, *groups = np.split(
                start + order, chunk[order].searchsorted(class_offsets[:-1])
            )
            for class_id, ((low, high), positions) in enumerate(
                zip(pairwise(class_offsets), groups)
            ):
                batch_size = 1 + _SCORES_AT_ONCE // (self.classes + high - low)
                for batch_start in range(0, len(positions), batch_size):
                    yield class_id, slice(low, high), positions[
                        batch_start : batch_start + batch_size
                    ]

    def _barring_empty(self, class_bias: np.ndarray) -> np.ndarray:
        """Return the class biases with empty classes masked to -inf, so they are never predicted."""
        masked_bias = class_bias.copy()
        masked_bias[[i for i, size in enumerate(self.class_sizes) if not size]] = (
            -np.inf
        )
        return masked_bias

    def _borders(self) -> np.ndarray:
        """Return the index of each class's first outcome, followed by the total outcome count."""
        return np.array([0, *accumulate(self.class_sizes or [1] * self.classes)])

    def _outcome_classes(self) -> np.ndarray:
        return np.repeat(np.arange(self.classes), self.class_sizes or 1)

    def _offsets(self) -> list[int]:
        return [offset for offset in range(2 * self.reach + 1) if offset != self.reach]

    def _shapes(self) -> list[tuple[int, int]]:
        num_outcomes = sum(self.class_sizes) or self.classes
        return [
            (self.embedding, self.symbols),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
            (num_outcomes, self.hidden),
            (num_outcomes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for shape in self._shapes():
            layers.append(weights[start : start + math.prod(shape)].reshape(shape))
            start += math.prod(shape)
        return layers


class RMSPropTrainer:
    """Trains a copy of the weights using RMSProp with a decaying learning rate."""

    def __init__(self, network: Network, weights: np.ndarray, rate: float, seed: int):
        self.weights = weights.copy()
        self._network, self._rate = network, rate
        self._squares = np.zeros_like(weights)
        self._steps = 0
        self._random = np.random.default_rng(seed)

    def learn(self, symbols: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over a sequence, in mini-batches of shuffled contiguous spans."""
        context_size = self._network.reach
        span_starts = self._random.permutation(
            np.arange(0, len(symbols) - 2 * context_size, _STRIP)
        )
        for i in range(0, len(span_starts), _STRIPS_PER_STEP):
            positions = span_starts[i : i + _STRIPS_PER_STEP, None] + np.arange(
                _STRIP + 2 * context_size
            )
            batch_targets = targets.take(positions, mode="clip")
            batch_targets[:, :context_size] = batch_targets[:, -context_size:] = (
                NO_TARGET
            )
            self._step(
                symbols.take(positions.ravel(), mode="clip"), batch_targets.ravel()
            )

    def _step(self, symbols: np.ndarray, targets: np.ndarray) -> None:
        gradient = self._network.gradient(self.weights, symbols, targets)
        self._steps += 1
        delta = gradient * gradient
        delta += 1e-10
        delta -= self._squares
        delta /= min(self._steps, 100)
        self._squares += delta
        gradient *= self._rate / math.sqrt(1 + self._steps / 100)
        gradient /= np.sqrt(self._squares, out=delta)
        self.weights -= gradient


def _relu_layer(
    weights: np.ndarray, bias: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    outputs = weights @ inputs
    outputs += bias
    # np.maximum is faster against a row of zeros than against a scalar zero.
    return np.maximum(outputs, np.zeros(outputs.shape[1], outputs.dtype), out=outputs)


def _compute_logits(
    weights: np.ndarray, bias: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Compute a layer's logits, shifted so that the maximum of each column is 0."""
    logits = weights @ inputs
    logits += bias
    logits -= np.maximum.reduce(logits)
    return logits


def _log_softmax_at(logits: np.ndarray, target_rows: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column at its target row. Overwrites ``logits``."""
    target_logits = logits[target_rows, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _cross_entropy_gradient(
    logits: np.ndarray, target_indices: np.ndarray, loss_weights: np.ndarray
) -> np.ndarray:
    """Overwrite ``logits`` with the cross-entropy gradient, weighting columns by ``loss_weights``.

    ``target_indices`` holds the flat index of each column's target logit.
    """
    np.exp(logits, out=logits)
    logits *= loss_weights / np.add.reduce(logits)
    logits.ravel()[target_indices] -= loss_weights
    return logits
