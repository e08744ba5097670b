"""Hidden Markov models of behaviour: score, decode and fit sequences of actions.

Every sequence is one array, so forward, backward and best-path passes run on
many sequences at once inside a task. A sequence's probabilities are rescaled
at every step, so long ones do not underflow. What a fit needs from the data
are expected counts, a few numbers per batch that Spark sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classica.operators.experience import dedupe_steps, valid_action

#: Actions times modes of the sequences that are worked on at once.
CELLS = 400_000


@dataclass(frozen=True)
class Model:
    """Probabilities of the first mode, of the next mode by mode, and of actions by mode."""

    start: np.ndarray
    change: np.ndarray
    emission: np.ndarray

    def refitted(self, counts: np.ndarray) -> Model:
        """The model that expected counts suggest; a distribution without counts stays."""
        k, a = self.emission.shape
        parts = np.split(counts, [k, k + k * k])
        new = [parts[0][None], parts[1].reshape(k, k), parts[2].reshape(k, a)]
        old = [self.start[None], self.change, self.emission]
        totals = [n.sum(axis=1, keepdims=True) for n in new]
        start, change, emission = [np.where(t > 0, n / np.where(t > 0, t, 1), o) for n, t, o in zip(new, totals, old, strict=True)]
        return Model(start[0], change, emission)


#: Exploring at random, or heading down and right for the goal.
MODES = Model(np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.1, 0.9]]), np.array([[0.25] * 4, [0.05, 0.45, 0.45, 0.05]]))


def action_sequences(log: DataFrame) -> DataFrame:
    """`agent_id, episode_id, actions`: the valid actions of every episode in step order, if it has any."""
    return (dedupe_steps(log).where(valid_action()).groupBy("agent_id", "episode_id")
            .agg(F.array_sort(F.collect_list(F.struct("step", "action"))).alias("moves"))
            .select("agent_id", "episode_id", F.transform("moves", lambda m: m["action"].cast("int")).alias("actions")))


def _padded(sequences: list[np.ndarray], modes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length side by side: their numbers, actions (-1 after the end) and lengths."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(lengths, kind="stable")[::-1]
    first = 0
    while first < len(order):
        own = order[first:first + max(1, CELLS // (modes * int(lengths[order[first]])))]
        actions = np.full((len(own), int(lengths[own[0]])), -1)
        actions[np.arange(actions.shape[1]) < lengths[own][:, None]] = np.concatenate([sequences[i] for i in own])
        yield own, actions, lengths[own]
        first += len(own)


def expected_counts(model: Model, actions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each sequence, and its expected starts, mode changes and mode-action pairs in one row."""
    rows, steps = actions.shape
    k, n_actions = model.emission.shape
    seen = np.where(actions[..., None] >= 0, model.emission.T[actions], 1.0)
    forward, scale = np.empty((steps, rows, k)), np.ones((steps, rows))
    for t in range(steps):
        own = (model.start if t == 0 else forward[t - 1] @ model.change) * seen[:, t]
        inside = actions[:, t] >= 0
        total = own.sum(axis=1)
        scale[t] = np.where(inside, total, 1.0)
        forward[t] = np.where(inside[:, None], own / np.where(total > 0, total, 1.0)[:, None], 0.0)
    with np.errstate(divide="ignore"):
        likelihood = np.log(scale).sum(axis=0)
    safe = np.where(scale > 0, scale, 1.0)
    changes, pairs, behind = np.zeros((rows, k, k)), np.zeros((rows, k, n_actions)), np.ones((rows, k))
    everyone = np.arange(rows)
    for t in range(steps - 1, -1, -1):
        inside = actions[:, t] >= 0
        modes = forward[t] * behind
        pairs[everyone[inside], :, actions[inside, t]] += modes[inside]
        if t:
            ahead = seen[:, t] * behind / safe[t][:, None]
            changes[inside] += forward[t - 1][inside, :, None] * model.change * ahead[inside, None]
            behind = np.where(inside[:, None], ahead @ model.change.T, 1.0)
    return likelihood, np.concatenate([modes, changes.reshape(rows, -1), pairs.reshape(rows, -1)], axis=1)


def total_counts(model: Model, actions: np.ndarray, lengths: np.ndarray) -> tuple[float, np.ndarray]:
    """The sums over all sequences, longest first, of what `expected_counts` gives for each."""
    k, n_actions = model.emission.shape
    inside = [int(np.searchsorted(-lengths, -t)) for t in range(actions.shape[1])]
    likelihood, forward, seen = 0.0, [], []
    for t, n in enumerate(inside):
        probable = model.emission.T[actions[:n, t]]
        own = (forward[-1][:n] @ model.change if t else model.start) * probable
        total = own.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore"):
            likelihood += float(np.log(total).sum())
        safe = np.where(total > 0, total, 1.0)
        forward.append(own / safe)
        seen.append(probable / safe)
    changes, pairs, behind = np.zeros((k, k)), np.zeros((k, n_actions)), np.ones((inside[-1], k))
    for t in range(len(inside) - 1, -1, -1):
        n = inside[t]
        modes = forward[t] * behind
        pairs += [np.bincount(actions[:n, t], weights, n_actions) for weights in modes.T]
        if t:
            ahead = seen[t] * behind
            changes += forward[t - 1][:n].T @ ahead
            behind = np.ones((inside[t - 1], k))
            behind[:n] = ahead @ model.change.T
    return likelihood, np.concatenate([modes.sum(axis=0), (changes * model.change).ravel(), pairs.ravel()])


def best_paths(model: Model, actions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability and modes of each sequence's likeliest path."""
    rows, steps = actions.shape
    with np.errstate(divide="ignore"):
        start, change, emission = np.log(model.start), np.log(model.change), np.log(model.emission)
    best, came = start + emission.T[actions[:, 0]], np.zeros((steps, rows, len(start)), np.int8)
    stay = np.arange(len(start))
    for t in range(1, steps):
        inside = (actions[:, t] >= 0)[:, None]
        ways = best[:, :, None] + change
        came[t] = np.where(inside, ways.argmax(axis=1), stay)
        best = np.where(inside, ways.max(axis=1) + emission.T[actions[:, t]], best)
    path = np.empty((rows, steps), np.int64)
    path[:, -1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        path[:, t - 1] = came[t][np.arange(rows), path[:, t]]
    return best.max(axis=1), path


def decode(sequences: DataFrame, model: Model) -> DataFrame:
    """Score, likeliest path and expected counts of every sequence; an impossible one has log-likelihood -inf and counts of 0."""
    k = len(model.start)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, actions, lengths in _padded(list(batch["actions"]), k):
                likelihood, counts = expected_counts(model, actions)
                best, path = best_paths(model, actions)
                in_modes = counts[:, k + k * k:].reshape(len(own), k, -1).sum(axis=2)
                yield pd.DataFrame({
                    "agent_id": batch["agent_id"].to_numpy()[own], "episode_id": batch["episode_id"].to_numpy()[own], "length": lengths,
                    "log_likelihood": likelihood, "best_log_prob": best, "path": [p[:n] for p, n in zip(path, lengths, strict=True)],
                    "mode_counts": list(in_modes), "counts": list(counts)})

    return sequences.mapInPandas(run, "agent_id long, episode_id long, length int, log_likelihood double, best_log_prob double, "
                                      "path array<int>, mode_counts array<double>, counts array<double>")


def summed_counts(sequences: DataFrame, model: Model) -> tuple[float, np.ndarray]:
    """Log-likelihood and expected counts of all sequences together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, actions, lengths in _padded(list(batch["actions"]), len(model.start)):
                likelihood, counts = total_counts(model, actions, lengths)
                yield pd.DataFrame([[likelihood, *counts]])

    size = model.start.size + model.change.size + model.emission.size
    names = [f"c{i}" for i in range(size + 1)]
    total = sequences.select("actions").mapInPandas(run, ", ".join(f"{n} double" for n in names)).agg(
        *[F.coalesce(F.sum(n), F.lit(0.0)) for n in names]).first()
    return total[0], np.array(total[1:])


def fit(sequences: DataFrame, model: Model = MODES, rounds: int = 50) -> list[tuple[float, Model]]:
    """Log-likelihood and model of every round of expectation maximisation, the given model first."""
    history = []
    for _ in range(rounds + 1):
        likelihood, counts = summed_counts(sequences, model)
        history.append((likelihood, model))
        model = model.refitted(counts)
    return history
