"""A toxicity classifier that runs a recurrent network over overlapping windows of words.

A text's score is the maximum over its windows. Labels apply to whole texts (multiple-instance
learning), so training alternates between selecting each text's top-scoring window under the current
weights and training on those windows, along with random windows from non-toxic texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from hazegraph.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    parent_indices,
    concat_ranges,
)
from hazegraph.llm.recurrent import (
    Adam,
    Parameters,
    forward,
    compute_gradients,
    init_parameters,
    sigmoid,
)
from hazegraph.llm.word_inputs import (
    EMBEDDING_ROWS,
    EVIDENCE_CHANNELS,
    EvidenceTable,
    spell,
    fit_evidence,
)
from hazegraph.llm.words import split_words

WINDOW_WORDS, STRIDE_WORDS = 128, 96

_HIDDEN, _EMBEDDING_SIZE = 8, 4
_WINDOWS_PER_BATCH = 512

_SEARCHES = 3
_STEPS_PER_SEARCH = 60
_PER_KIND = 24
_RATE, _EMBEDDING_RATE = 0.03, 0.03
_LABEL_SMOOTHING = 0.01


class _Windows:
    """Sliding windows over texts, given their token offsets. The last window ends with its text."""

    def __init__(self, bounds: np.ndarray):
        max_offsets = np.maximum(np.diff(bounds) - WINDOW_WORDS, 0)
        counts = 1 - (-max_offsets // STRIDE_WORDS)
        self.text = parent_indices(counts)
        self.firsts = lengths_to_offsets(counts)[:-1]
        offsets = STRIDE_WORDS * concat_ranges(np.zeros_like(counts), counts)
        self.starts = bounds[self.text] + np.minimum(offsets, max_offsets[self.text])
        self.ends = np.minimum(self.starts + WINDOW_WORDS, bounds[self.text + 1])

    def tokens(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return token positions and a mask that is false for padding, shaped (step, window)."""
        positions = self.starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < self.ends[window_ids]
        return positions * mask, mask

    def logits(self, network: Parameters, get_inputs: Callable) -> np.ndarray:
        """Compute the network's logit for every window."""
        batch_logits = []
        for batch_start in range(0, len(self.starts), _WINDOWS_PER_BATCH):
            positions, mask = self.tokens(
                slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            )
            inputs = get_inputs(positions)
            inputs[~mask] = 0
            batch_logits.append(forward(network, inputs, mask).logits)
        return np.concatenate(batch_logits)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window."""
        return np.lexsort((-scores, self.text))[self.firsts]


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size classifier (about 4 MB). Predicts the base rate if it has no network."""

    base_rate: float
    evidence: EvidenceTable | None = None
    embeddings: np.ndarray | None = None
    network: Parameters | None = None

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or zero for texts with no words."""
        encoded = spell(texts)
        has_words = np.diff(encoded.bounds) > 0
        if self.network is None or not has_words.any():
            return has_words * self.base_rate
        word_inputs = _build_inputs(
            self.evidence.of_words(encoded), self.embeddings, encoded.embedding_rows
        )
        windows = _Windows(encoded.bounds)
        logits = windows.logits(
            self.network,
            lambda positions: word_inputs.take(encoded.tokens[positions], axis=0),
        )
        return has_words * sigmoid(
            np.maximum.reduceat(logits, windows.firsts).astype(float)
        )


def train_model(
    texts: Sequence[bytes], labels: np.ndarray, base_rate: float, seed: int = 0
) -> ToxicityModel:
    """Fit a model to texts labelled 0 or 1, calibrated to the corpus's toxic `base_rate`."""
    deduped_indices = _select_dissimilar_texts(texts, labels)
    encoded, labels = (
        spell([texts[index] for index in deduped_indices]),
        labels[deduped_indices],
    )
    has_words = np.diff(encoded.bounds) > 0
    indices_by_label = [
        np.flatnonzero(has_words & (labels == label)) for label in (0, 1)
    ]
    if not all(map(len, indices_by_label)):
        return ToxicityModel(base_rate)

    rng = np.random.default_rng(seed)
    evidence, leave_one_out = fit_evidence(encoded, labels)
    embeddings = np.zeros((EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32)
    network = init_parameters(EVIDENCE_CHANNELS + 2 * _EMBEDDING_SIZE, _HIDDEN, rng)
    optimizer = Adam(network)
    windows = _Windows(encoded.bounds)
    targets = np.float32(
        [_LABEL_SMOOTHING, _LABEL_SMOOTHING, 1 - _LABEL_SMOOTHING]
    ).repeat(_PER_KIND)

    def get_embedding_rows(positions: np.ndarray) -> np.ndarray:
        return encoded.embedding_rows.take(encoded.tokens[positions], axis=0)

    def get_inputs(positions: np.ndarray) -> np.ndarray:
        return _build_inputs(
            leave_one_out.take(positions, axis=0),
            embeddings,
            get_embedding_rows(positions),
        )

    def train_step(window_ids: np.ndarray, lr_scale: float) -> None:
        positions, mask = windows.tokens(window_ids)
        outputs = forward(
            network, get_inputs(positions) * mask[..., None], mask, training=True
        )
        logit_grads = (sigmoid(outputs.logits) - targets) / len(targets)
        network_grads, input_grads = compute_gradients(network, outputs, logit_grads)
        optimizer.step(network_grads, lr_scale * _RATE)
        updates = -lr_scale * _EMBEDDING_RATE * input_grads[mask][:, EVIDENCE_CHANNELS:]
        _update_embeddings(embeddings, get_embedding_rows(positions[mask]), updates)

    # The network is untrained in the first round, so rank windows by their sum of squared evidence.
    cumulative_evidence = np.append(
        0, np.einsum("ij,ij->i", leave_one_out, leave_one_out).cumsum(dtype=float)
    )
    initial_scores = (
        cumulative_evidence[windows.ends] - cumulative_evidence[windows.starts]
    )
    non_toxic_windows = np.flatnonzero(np.isin(windows.text, indices_by_label[0]))
    lr_schedule = (
        np.linspace(1, 0.1, _SEARCHES * _STEPS_PER_SEARCH)
        .reshape(_SEARCHES, -1)
        .tolist()
    )
    for round_index in range(_SEARCHES):
        top_windows = windows.worst(
            windows.logits(network, get_inputs) if round_index else initial_scores
        )
        strata = (
            non_toxic_windows,
            top_windows[indices_by_label[0]],
            top_windows[indices_by_label[1]],
        )
        for lr_scale in lr_schedule[round_index]:
            train_step(
                np.concatenate([rng.choice(stratum, _PER_KIND) for stratum in strata]),
                lr_scale,
            )

    # Batches are class-balanced over top-scoring windows, so add the prior log-odds to the bias.
    network["offset"] += np.log(base_rate / (1 - base_rate))
    return ToxicityModel(base_rate, evidence, embeddings, network)


def _select_dissimilar_texts(texts: Sequence[bytes], labels: np.ndarray) -> list[int]:
    """Return the indices of texts that are not near-duplicates of an earlier text in their class.

    Texts are compared by their smallest word trigram hashes (bottom-k MinHash). Without this, a
    toxic text with many variants would make all of its benign words look predictive.
    """
    seen, selected_indices = set(), []
    for index, (text, label) in enumerate(zip(texts, labels)):
        [trigram_hashes] = ngram_hashes(split_words([text]).hashes(), (3,))
        min_hashes = np.unique(trigram_hashes)[:6].tolist()
        fingerprints = {
            (label, *pair) for pair in zip(min_hashes[::2], min_hashes[1::2])
        }
        if seen.isdisjoint(fingerprints):
            selected_indices.append(index)
        seen |= fingerprints
    return selected_indices


def _build_inputs(
    evidence: np.ndarray, embeddings: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    word_vectors, *char_vectors = (
        embeddings.take(indices, axis=0) for indices in np.moveaxis(rows, -1, 0)
    )
    return np.concatenate((evidence, word_vectors, sum(char_vectors)), axis=-1)


def _update_embeddings(
    embeddings: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    for column, word_updates, char_updates in zip(
        embeddings.T, *np.split(updates.T, 2)
    ):
        np.add.at(column, rows[:, 0], word_updates)
        np.add.at(column, rows[:, 1:].ravel(), char_updates.repeat(rows.shape[1] - 1))
