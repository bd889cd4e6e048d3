"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector is the sum of hashed embeddings of the word and its byte prefixes, so inflected
forms share parameters. Filters of several widths are convolved over the full text, followed by
global max pooling and a logistic output layer.

Hashes are 32-bit because, with max pooling, a single collision could decide a document's class.
Only hashes that occur in multiple training texts get a stored embedding; all others map to zero.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.corpus import slice_by_bytes, utf8_bytes

_BATCH_BYTES = 2**20
_COUNT_BATCH_SIZE = 256
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BYTES = np.array([n >= 0x80 or chr(n).isalnum() for n in range(256)])
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class NetworkConfig:
    """Model and training hyperparameters. `label_noise` is the assumed label error rate."""

    stem_bytes: tuple[int, ...] = (5, 7)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    epochs: int = 6
    least_steps: int = 300
    batch_rows: int = 32
    spread: float = 0.1
    rate: float = 0.1
    embedding_rate: float = 0.02
    label_noise: float = 0.05
    seed: int = 0


def hash_words(texts: pa.Array, shape: NetworkConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and prefix hashes of all texts, and the start offset of each text.

    Each text is padded on both sides with hash 0, so no filter window spans two texts.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = utf8_bytes(pc.binary_replace_slice(normalised, 0, 0, " "))
    data = np.append(data, np.zeros(8, np.uint8))
    boundaries = np.flatnonzero(np.diff(_WORD_BYTES.take(data))) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Strided view that reads the eight bytes at each offset as a uint64.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    suffixes = np.where(
        lengths > 8, uint64_view[np.maximum(starts + lengths - 8, 0)], 0
    )
    keys = [prefixes ^ _mix_hash(suffixes + lengths.astype(np.uint64))]
    keys += [
        ~(prefixes & _LOW_BYTE_MASKS[size]) * (2 * size + 1)
        for size in shape.stem_bytes
    ]
    hashes = _mix_hash(np.stack(keys)) * _HASH_MULTIPLIER >> 32

    padding = max(max(shape.widths) - 1, 1)
    word_offsets = np.searchsorted(starts, offsets)
    shifts = 2 * padding * np.arange(len(texts))
    padded = np.zeros((len(keys), len(starts) + 2 * padding * len(texts)), np.uint32)
    padded[
        :, np.arange(len(starts)) + np.repeat(shifts + padding, np.diff(word_offsets))
    ] = hashes
    return padded, word_offsets[:-1] + shifts


class ConvNet:
    """Binary text classifier. Scores every text 0.5 until it is fitted on both classes."""

    def __init__(self, shape: NetworkConfig):
        self.shape = shape
        self._rng = np.random.default_rng(shape.seed)
        widths = np.repeat(shape.widths, shape.filters)
        # All filters are stored at the maximum width; taps beyond a filter's width are masked to 0.
        self._taps = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        kernels = self._rng.normal(
            0, 0.1, (widths.max(), len(widths), shape.dimensions)
        )
        kernels[:, :, 0] += 1 / widths
        self.kernels = (kernels * self._taps).astype(np.float32)
        self.hashes = np.zeros(1, np.uint32)
        self.embeddings = np.zeros((1, shape.dimensions), np.float32)
        self.biases = np.zeros(len(widths))
        self.weights = np.zeros(len(widths))
        self.intercept = np.zeros(1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each non-null text, without truncation."""
        scores = np.empty(len(texts))
        for batch in slice_by_bytes(texts, _BATCH_BYTES):
            hashes, starts = hash_words(texts[batch], self.shape)
            conv_out = self._convolve(self._embed(self.rows_of(hashes)))
            pooled = np.maximum.reduceat(conv_out, starts, axis=1)
            scores[batch] = self._decide(pooled.T)[1]
        return scores

    def fit(self, texts: pa.Array, labels: np.ndarray) -> "ConvNet":
        """Minimise the log loss with AdaGrad on class-balanced mini-batches."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return self
        config = self.shape
        # Hashing twice is cheap and avoids holding both hashes and embedding indices in memory.
        self.hashes, doc_freq, association = _score_hashes(
            self._documents(texts), labels
        )
        # Random init lets filters learn phrases. Rare words start near zero, like unknown words.
        noise = self._rng.normal(
            0, config.spread, (len(self.hashes), config.dimensions)
        )
        noise *= np.sqrt(doc_freq / len(labels))[:, None]
        self.embeddings = noise.astype(np.float32)
        self.embeddings[:, 0] = association
        self.embeddings[0] = 0
        documents = list(self._documents(texts, as_rows=True))

        dense_params = [self.kernels, self.biases, self.weights, self.intercept]
        accumulators = [np.full(param.shape, 1e-3) for param in dense_params]
        row_accumulators = np.full(len(self.embeddings), 1e-3)
        per_class = config.batch_rows // 2
        for _ in range(
            max(config.least_steps, config.epochs * len(labels) // config.batch_rows)
        ):
            batch = np.concatenate(
                [self._rng.choice(idx, per_class) for idx in class_indices]
            )
            grads, rows, row_grads = self.gradients(
                [documents[n] for n in batch], labels[batch]
            )
            for param, accumulator, grad in zip(
                dense_params, accumulators, grads, strict=True
            ):
                accumulator += grad**2
                param -= config.rate * grad / np.sqrt(accumulator)
            row_accumulators[rows] += np.square(row_grads).mean(axis=1)
            step_sizes = config.embedding_rate / np.sqrt(row_accumulators[rows, None])
            self.embeddings[rows] -= step_sizes * row_grads
        return self

    def gradients(
        self, documents: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute mean log loss gradients for the dense parameters and active embedding rows."""
        token_ids = np.concatenate(documents, axis=1)
        vectors = self._embed(token_ids)
        conv_out = self._convolve(vectors)
        ends = np.cumsum([document.shape[1] for document in documents])
        spans = zip([0, *ends[:-1]], ends, strict=True)
        max_indices = np.array(
            [start + conv_out[:, start:end].argmax(1) for start, end in spans]
        )
        hidden, scores = self._decide(conv_out[np.arange(len(conv_out)), max_indices])

        # Account for label noise, which down-weights examples that are probably mislabelled.
        reliability = 1 - 2 * self.shape.label_noise
        noisy_probs = self.shape.label_noise + reliability * scores
        damping = (
            reliability * scores * (1 - scores) / (noisy_probs * (1 - noisy_probs))
        )
        errors = damping * (noisy_probs - labels) / len(labels)
        pooled_grads = np.outer(errors, self.weights) * (hidden > 0)
        # Max pooling backpropagates only to the argmax window. Axes: tap, text, filter.
        windows = np.minimum(
            max_indices + np.arange(len(self._taps))[:, None, None], ends[-1] - 1
        )
        kernel_grads = (
            np.einsum("nf,tnfd->tfd", pooled_grads, vectors[windows]) * self._taps
        )
        vector_grads = np.einsum("nf,tfd->tnfd", pooled_grads, self.kernels)
        rows, inverse_indices = np.unique(token_ids[:, windows], return_inverse=True)
        row_grads = np.zeros((len(rows), self.shape.dimensions))
        np.add.at(row_grads, inverse_indices.reshape(-1, *windows.shape), vector_grads)
        grads = [
            kernel_grads,
            pooled_grads.sum(0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return grads, rows[rows > 0], row_grads[rows > 0]

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash's embedding row. Unknown hashes map to row 0, which is always zero."""
        rows = pc.index_in(hashes.ravel(), pa.array(self.hashes)).fill_null(0)
        return rows.to_numpy().reshape(hashes.shape)

    def _documents(
        self, texts: pa.Array, as_rows: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield each text's word hashes, or its embedding row indices if `as_rows` is set."""
        for batch in slice_by_bytes(texts, _BATCH_BYTES // 2):
            hashes, starts = hash_words(texts[batch], self.shape)
            yield from np.split(
                self.rows_of(hashes) if as_rows else hashes, starts[1:], axis=1
            )

    def _embed(self, token_ids: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(rows, axis=0) for rows in token_ids)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Apply every filter to the window starting at each word."""
        conv_out = self.kernels[0] @ vectors.T
        for tap in range(1, len(self.kernels)):
            conv_out[:, :-tap] += self.kernels[tap] @ vectors[tap:].T
        return conv_out

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0)
        return hidden, (1 + np.tanh((hidden @ self.weights + self.intercept) / 2)) / 2


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    keys = keys * _HASH_MULTIPLIER
    return keys ^ keys >> 32


def _document_frequencies(
    documents: Iterable[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted unique hashes with their overall and class 1 document frequencies."""
    hashes = np.zeros(0, np.uint32)
    doc_freq = np.zeros(0, np.int32)
    pos_freq = np.zeros(0, np.int32)
    labelled_docs = zip(map(np.unique, documents), labels, strict=True)
    while batch := list(islice(labelled_docs, _COUNT_BATCH_SIZE)):
        batch_hashes = np.unique(np.hstack([doc_hashes for doc_hashes, _ in batch]))
        new_hashes = np.setdiff1d(batch_hashes, hashes, assume_unique=True)
        indices = np.searchsorted(hashes, new_hashes)
        hashes = np.insert(hashes, indices, new_hashes)
        doc_freq = np.insert(doc_freq, indices, 0)
        pos_freq = np.insert(pos_freq, indices, 0)
        for doc_hashes, label in batch:
            indices = np.searchsorted(hashes, doc_hashes)
            doc_freq[indices] += 1
            pos_freq[indices] += bool(label)
    return hashes, doc_freq, pos_freq


def _score_hashes(
    documents: Iterable[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return hashes found in multiple documents, their frequencies and class 1 association scores.

    With random initialisation, max pooling rarely selects the one discriminative word in a long
    text, so the network overfits. Initialising one embedding dimension with these scores directs
    it to those words.
    """
    hashes, doc_freq, pos_freq = _document_frequencies(documents, labels)
    prior = pos_freq.sum() / doc_freq.sum()
    in_vocab = doc_freq > 1
    hashes = hashes[in_vocab]
    doc_freq = doc_freq[in_vocab]
    pos_freq = pos_freq[in_vocab]
    rate = np.clip(pos_freq / doc_freq, 1e-9, 1 - 1e-9)
    llr = doc_freq * (
        rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
    )
    # Correct the log-likelihood ratio for multiple comparisons among words at least as frequent.
    num_tests = len(doc_freq) - np.searchsorted(np.sort(doc_freq), doc_freq)
    purity = np.maximum((rate - prior) / (1 - prior), 0)
    association = purity**2 * np.log1p(
        np.logaddexp(0, llr - np.log(num_tests / doc_freq))
    )
    return hashes, doc_freq, association
