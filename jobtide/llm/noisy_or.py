"""A sentence classifier trained on document-level labels.

The probability that a sentence is toxic is a logistic function of its hashed words and word
prefixes. A document is toxic if any of its sentences is, which under the noisy-or model has
probability ``1 - prod(1 - p)``. Maximising the likelihood of the document labels attributes them to
the sentences that best explain them. See Maron and Lozano-Perez, "A framework for multiple-instance
learning", NIPS 1997.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.arrays import (
    ALPHANUMERIC,
    normalize_text,
    offsets_to_segment_ids,
    split_tokens,
    to_byte_buffer,
)

FEATURE_BITS = 22
# Hash each whole word and its byte prefixes. Prefixes generalise to word forms not seen in training.
PREFIX_LENGTHS = (None, 4, 6, 8)

TRAINING_STEPS = 150
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.001
INITIAL_BIAS = -8.0


class Bags(NamedTuple):
    """Documents as bags of sentences: features and sentence index per word, and document index per sentence."""

    features: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    documents: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        normalized = normalize_text(texts)
        words, (boundaries, offsets) = split_tokens(
            normalized, ALPHANUMERIC
        ), find_sentence_boundaries(normalized)
        features = np.stack(
            [
                words.hashes(prefix_len) >> 64 - FEATURE_BITS
                for prefix_len in PREFIX_LENGTHS
            ]
        ).view(np.int64)
        return cls(
            features,
            offsets_to_segment_ids(np.searchsorted(words.starts, boundaries)),
            offsets_to_segment_ids(offsets),
            len(texts),
        )

    def wordy(self) -> np.ndarray:
        """Return a mask of the sentences that contain at least one word."""
        return np.bincount(self.sentence, minlength=len(self.document)) > 0


class NoisyOr(NamedTuple):
    """A sparse noisy-or model: feature ids, their weights, and the bias (log odds with none of the features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, sentences: pa.Table) -> "NoisyOr":
        """Maximise the regularised likelihood of the labels with Adam, keeping weights non-negative.

        Each row of ``sentences(doc_id, toxic, repeats, columns)`` represents ``repeats`` sentences
        from one document that contain exactly the ``features`` indexed by ``columns``.
        """
        _, first_idx, doc_idx = np.unique(
            sentences["doc_id"].to_numpy(), return_index=True, return_inverse=True
        )
        is_toxic = sentences["toxic"].to_numpy()[first_idx] == 1
        repeats = sentences["repeats"].to_numpy()
        feature_idx, sentence_idx = (
            fn(sentences["columns"]).to_numpy()
            for fn in (pc.list_flatten, pc.list_parent_indices)
        )

        parameters = np.append(np.zeros(len(features)), INITIAL_BIAS)
        first_moment, second_moment = np.zeros((2, len(parameters)))
        for step in range(1, TRAINING_STEPS + 1):
            hazards = np.logaddexp(
                0,
                parameters[-1]
                + np.bincount(sentence_idx, parameters[feature_idx], len(doc_idx)),
            )
            doc_hazards = np.bincount(doc_idx, repeats * hazards).clip(1e-9, 50)
            logit_grad = (
                np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)[doc_idx]
                * repeats
                * -np.expm1(-hazards)
            )
            penalty_grad = np.append(
                WEIGHT_DECAY * parameters[:-1], parameters[-1] - INITIAL_BIAS
            )
            gradient = (
                np.append(
                    np.bincount(feature_idx, logit_grad[sentence_idx], len(features)),
                    logit_grad.sum(),
                )
                + penalty_grad
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            parameters -= (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
            parameters[:-1] = parameters[:-1].clip(0)
        return cls(features, parameters[:-1], parameters[-1])

    def table(self) -> np.ndarray:
        """Return a dense lookup table of weights, indexed by feature hash."""
        weight_table = np.zeros(1 << FEATURE_BITS, np.float32)
        weight_table[self.features] = self.weights
        return weight_table

    def hazards(self, bags: Bags, weight_table: np.ndarray) -> np.ndarray:
        """Return ``-log(1 - p)`` per sentence, which is additive under noisy-or. Sentences without words get 0."""
        log_odds = self.bias + np.bincount(
            bags.sentence, weight_table.take(bags.features).sum(0), len(bags.document)
        )
        return np.logaddexp(0, log_odds) * bags.wordy()


def find_sentence_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of a batch's sentence boundaries, and each text's offset into the sentences.

    A sentence ends at the end of a line, or at the space after a full stop, question or exclamation mark.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.append(True, data == ord("\n"))
    is_boundary[2:] |= ((data == ord(".")) | (data == ord("?")) | (data == ord("!")))[
        :-1
    ] & (data[1:] == ord(" "))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, np.searchsorted(boundaries, text_offsets)
