"""A linear-chain conditional random field (CRF) for word labeling, built on flat NumPy arrays.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001). The features of a word
are its identity, its prefixes and suffixes, and its UTF-8 byte n-grams. All features are hashed
into a single weight table, so the model size is independent of the training data.
"""

from dataclasses import dataclass

import numpy as np

from tickengine.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    hash_slices,
    factorize,
    concat_ranges,
)
from tickengine.llm.words import WordBatch

_TABLE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)

_CHAIN_WORDS = 48
_CHAINS_PER_STEP = 64
# Mean number of consecutive words that a training chain samples from one example.
_MEAN_RUN_WORDS = 24
_LEARNING_RATE = 0.15


class Features:
    """Hashed features of the selected words, stored as row indices into the weight table.

    Each word has one column in ``whole`` and one column per byte in ``ngrams``.
    """

    def __init__(self, words: WordBatch, word_indices: np.ndarray):
        data = words.texts.data
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        byte_windows = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=(1,))
        self.sizes = ends - starts

        def hash_features(
            feature_type: int, offsets: np.ndarray, sizes: np.ndarray
        ) -> np.ndarray:
            packed_bytes = byte_windows[offsets] & ((1 << 8 * sizes) - 1)
            return _hash_to_indices(
                (packed_bytes + (feature_type << 32)).view(np.uint64)
            )

        lexicon = _hash_to_indices(hash_slices(data, starts, ends))
        affixes = []
        for n in _AFFIX_BYTES:
            size = np.minimum(self.sizes, n)
            affixes += [
                hash_features(n, starts, size),
                hash_features(8 + n, ends - size, size),
            ]
        self.whole = np.stack([lexicon, *affixes])
        byte_offsets = concat_ranges(starts, self.sizes)
        bytes_left = np.repeat(ends, self.sizes) - byte_offsets
        self.ngrams = np.stack(
            [
                hash_features(16 + n, byte_offsets, np.minimum(bytes_left, n))
                for n in _NGRAM_BYTES
            ]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each word and label."""
        byte_scores = weights.take(self.ngrams, axis=0).sum(axis=0)
        ngram_scores = np.add.reduceat(
            byte_scores, sizes_to_bounds(self.sizes)[:-1], axis=0
        )
        return ngram_scores + weights.take(self.whole, axis=0).sum(axis=0)

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient: active weight rows and the word ``errors`` summed per row."""
        words = np.arange(len(errors))
        feature_words = [
            *[words] * len(self.whole),
            *[np.repeat(words, self.sizes)] * len(self.ngrams),
        ]
        rows = np.concatenate([*self.whole, *self.ngrams])
        codes, first_indices = factorize(rows)
        sums = [
            np.bincount(codes, label_errors)
            for label_errors in errors[np.concatenate(feature_words)].T
        ]
        return rows[first_indices], np.stack(sums, axis=1)


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` per hashed feature and label, and label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: WordBatch, max_chain_words: int) -> np.ndarray:
        """Return the marginal probability of each label for each word.

        Texts longer than ``max_chain_words`` words are decoded as several equal-length chains.
        """
        codes, first_indices = factorize(words.hashes())
        potentials = _softmax(Features(words, first_indices).scores(self.weights))
        chain_counts = -(-words.counts // max_chain_words)
        chain_lengths = -(-words.counts // np.maximum(chain_counts, 1))
        positions = words.position(np.arange(len(words)))
        chain_ids, steps = np.divmod(positions, chain_lengths[words.text_of])
        chain_ids += sizes_to_bounds(chain_counts)[words.text_of]

        shape = chain_lengths.max(initial=1), len(self.transitions), chain_counts.sum()
        padded_potentials = np.ones(shape, np.float32)
        padded_potentials[steps, :, chain_ids] = potentials[codes]
        marginals, _ = forward_backward(
            padded_potentials, np.bincount(chain_ids), self.transitions
        )
        return marginals[steps, :, chain_ids]


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals and expected transition counts for a batch of chains.

    ``potentials`` holds exponentiated scores indexed by (step, label, chain). Padding steps beyond
    a chain's length do not affect its result.
    """
    exp_transitions = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    forward = potentials.copy()
    for step, current in enumerate(forward):
        if step:
            current *= exp_transitions.T @ forward[step - 1]
        current /= current.sum(axis=0)

    backward = np.ones_like(forward[0])
    expected_counts = np.zeros_like(exp_transitions)
    for step in range(len(forward) - 1, 0, -1):
        is_active = step < lengths
        weighted_backward = potentials[step] * backward
        backward = np.where(is_active, exp_transitions @ weighted_backward, 1)
        normalizer = (forward[step - 1] * backward).sum(axis=0)
        expected_counts += (
            forward[step - 1] @ (weighted_backward * (is_active / normalizer)).T
        )
        forward[step - 1] *= backward / normalizer
        backward /= backward.sum(axis=0)
    return forward, expected_counts * exp_transitions


def fit_crf(
    words: WordBatch, labels: np.ndarray, num_labels: int, steps: int, seed: int = 0
) -> Crf:
    """Fit a CRF on one label per text, maximizing the conditional likelihood with AdaGrad.

    Training chains concatenate runs of words from different texts. The boundaries between runs
    train the transition weights on how often the label changes.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << _TABLE_BITS, num_labels), np.float32)
    transitions = np.zeros((num_labels, num_labels), np.float32)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    lengths = np.full(_CHAINS_PER_STEP, _CHAIN_WORDS)
    for _ in range(steps if len(words) else 0):
        word_indices = _sample_training_chains(words, rng)
        features = Features(words, word_indices.ravel())
        targets = np.eye(num_labels, dtype=np.float32)[
            labels[words.text_of[word_indices]]
        ]
        potentials = (
            _softmax(features.scores(weights)).reshape(targets.shape).transpose(0, 2, 1)
        )
        marginals, expected_counts = forward_backward(potentials, lengths, transitions)

        errors = targets - marginals.transpose(0, 2, 1)
        rows, gradient = features.gradient(errors.reshape(-1, num_labels))
        weight_sq_grads[rows] += gradient**2
        weights[rows] += _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[rows])
        gradient = np.einsum("sci,scj->ij", targets[:-1], targets[1:]) - expected_counts
        transition_sq_grads += gradient**2
        transitions += gradient / np.sqrt(transition_sq_grads)
    return Crf(weights, transitions)


def _sample_training_chains(words: WordBatch, rng: np.random.Generator) -> np.ndarray:
    """Sample (step, chain) word indices by concatenating runs with random starts and lengths."""
    num_words = _CHAIN_WORDS * _CHAINS_PER_STEP
    starts = rng.integers(len(words), size=num_words)
    sizes = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, num_words), words.room[starts]
    )
    num_runs = np.searchsorted(np.cumsum(sizes), num_words) + 1
    return (
        concat_ranges(starts[:num_runs], sizes[:num_runs])[:num_words]
        .reshape(_CHAINS_PER_STEP, -1)
        .T
    )


def _hash_to_indices(keys: np.ndarray) -> np.ndarray:
    return ((keys * GOLDEN_RATIO_64) >> (64 - _TABLE_BITS)).view(np.int64)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Return an unnormalized row-wise softmax, clipped so no outlier word can rule out a label."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
