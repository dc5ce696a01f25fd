"""Exact forward-backward inference on a batch of linear chains."""

from math import isqrt
from typing import NamedTuple

import numpy as np


class Posteriors(NamedTuple):
    """Marginal label probabilities of shape (labels, items), and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> Posteriors:
    """Compute posteriors for concatenated chains; ``start_mask`` marks each chain's first item.

    ``scores`` has shape (labels, items). ``transitions[a, b]`` is the score of a transition from
    label ``a`` to label ``b``.
    """
    emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max())
    forward = _compute_forward_messages(emissions, start_mask, exp_transitions)
    backward = _compute_forward_messages(
        emissions[:, ::-1], np.roll(start_mask, -1)[::-1], exp_transitions.T
    )[:, ::-1]
    prev_forward = np.roll(forward, 1, axis=1) * ~start_mask
    joint = np.where(start_mask, 1.0, exp_transitions.T @ prev_forward) * backward
    normalisers = joint.sum(axis=0)
    return Posteriors(
        joint / normalisers,
        exp_transitions * (prev_forward @ (backward / normalisers).T),
    )


def _compute_forward_messages(
    emissions: np.ndarray, start_mask: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message at every item.

    Items are split into chunks and each step is vectorised across them, so a long chain does not
    need an equally long loop. The first pass guesses each chunk's incoming message. Corrections
    then propagate from every chunk boundary until the messages converge to within rounding error.
    The influence of earlier items decays quickly, so this usually takes only a few steps.
    """
    num_labels, num_items = emissions.shape
    chunk_size = isqrt(num_items // 8) + 1
    num_chunks = -(-num_items // chunk_size)
    padding = num_chunks * chunk_size - num_items
    emissions = np.pad(emissions, [(0, 0), (0, padding)], constant_values=1)
    emissions = np.ascontiguousarray(
        emissions.reshape(num_labels, num_chunks, chunk_size).transpose(2, 0, 1)
    )
    start_mask = (
        np.pad(start_mask, (0, padding), constant_values=True)
        .reshape(num_chunks, chunk_size)
        .T
    )
    result = np.ones_like(emissions)

    def advance(
        messages: np.ndarray, step: int, chunks: np.ndarray | slice
    ) -> np.ndarray:
        updated = (
            np.where(start_mask[step, chunks], 1.0, exp_transitions.T @ messages)
            * emissions[step][:, chunks]
        )
        return updated / updated.sum(axis=0)

    for step in range(chunk_size):
        result[step] = advance(result[step - 1], step, slice(None))
    step, stale_chunks, messages = 0, np.arange(1, num_chunks), result[-1, :, :-1]
    while len(stale_chunks):
        messages = advance(messages, step, stale_chunks)
        converged = np.isclose(
            messages, result[step][:, stale_chunks], rtol=1e-14, atol=1e-300
        ).all(axis=0)
        result[step][:, stale_chunks] = messages
        chunk_increment, step = divmod(step + 1, chunk_size)
        active_mask = ~converged & (stale_chunks + chunk_increment < num_chunks)
        stale_chunks, messages = (
            stale_chunks[active_mask] + chunk_increment,
            messages[:, active_mask],
        )
    return result.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
