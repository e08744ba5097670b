"""Behaviour modes against all paths of short sequences, and policies in a world solved by hand."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from classica.operators import experience as X
from classica.operators import hidden_modes as H
from classica.plans import agents


def brute(model, actions):
    """Likelihood, best joint probability and expected counts from every mode path."""
    k, n = model.emission.shape
    total, best = 0.0, 0.0
    start, change, emission = np.zeros(k), np.zeros((k, k)), np.zeros((k, n))
    for path in product(range(k), repeat=len(actions)):
        p = model.start[path[0]] * math.prod(model.change[a, b] for a, b in zip(path, path[1:])) * math.prod(
            model.emission[m, a] for m, a in zip(path, actions, strict=True))
        total, best = total + p, max(best, p)
        start[path[0]] += p
        for a, b in zip(path, path[1:]):
            change[a, b] += p
        for m, a in zip(path, actions, strict=True):
            emission[m, a] += p
    return total, best, np.concatenate([start, change.ravel(), emission.ravel()]) / total


def test_decoding_equals_all_paths(spark):
    draw = np.random.default_rng(2)
    three = H.Model(draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 4, 3))
    sequences = [[1], [0, 3], *[draw.integers(0, 4, n).tolist() for n in (3, 5, 6, 6, 7)], [1, 2] * 20000]
    table = spark.createDataFrame([(1, i, s) for i, s in enumerate(sequences)], "agent_id long, episode_id long, actions array<int>")
    for model in (H.MODES, three):
        got = {r["episode_id"]: r for r in H.decode(table, model).collect()}
        for i, actions in enumerate(sequences[:-1]):
            total, best, counts = brute(model, actions)
            r = got[i]
            assert r["length"] == len(actions) == len(r["path"])
            assert r["log_likelihood"] == pytest.approx(math.log(total)) and r["best_log_prob"] == pytest.approx(math.log(best))
            assert r["counts"] == pytest.approx(counts) and sum(r["mode_counts"]) == pytest.approx(len(actions))
            path = r["path"]
            joint = math.log(model.start[path[0]]) + sum(math.log(model.change[a, b]) for a, b in zip(path, path[1:])) + sum(
                math.log(model.emission[m, a]) for m, a in zip(path, actions, strict=True))
            assert joint == pytest.approx(r["best_log_prob"])
        last = got[len(sequences) - 1]
        assert math.isfinite(last["log_likelihood"]) and sum(last["mode_counts"]) == pytest.approx(40000)
    one = {r["episode_id"]: r for r in H.decode(table, H.MODES).collect()}[0]
    assert math.exp(one["log_likelihood"]) == pytest.approx(0.35) and math.exp(one["best_log_prob"]) == pytest.approx(0.225)
    assert one["path"] == [1] and one["mode_counts"] == pytest.approx([0.125 / 0.35, 0.225 / 0.35])


def test_sums_equal_those_of_single_sequences():
    """Sequences of all lengths, and one that the model calls impossible."""
    draw = np.random.default_rng(5)
    model = H.Model(np.array([0.3, 0.7]), np.array([[0.6, 0.4], [0.2, 0.8]]), np.array([[0.5, 0.3, 0.2, 0.0], [0.1, 0.1, 0.8, 0.0]]))
    possible = [draw.integers(0, 3, n) for n in (1, 7, 4, 4, 12, 2)]
    for sequences in (possible, [*possible, np.array([0, 1, 3, 2])]):
        (_, actions, lengths), = H._padded(sequences, 2)
        likelihood, counts = H.expected_counts(model, actions)
        total, summed = H.total_counts(model, actions, lengths)
        assert total == pytest.approx(likelihood.sum()) and summed == pytest.approx(counts.sum(axis=0))


def test_fit_never_gets_worse(spark, small_dir):
    got = agents.hmm_fit(spark, small_dir, rounds=6).toPandas()
    assert len(got) == 14
    likelihood = got.groupby("round")["log_likelihood"].first().to_numpy()
    assert np.all(np.diff(likelihood) >= -1e-9 * abs(likelihood[0])) and likelihood[-1] > likelihood[0]
    assert got.groupby("round")["start"].sum().to_numpy() == pytest.approx(1)
    assert all(sum(c) == pytest.approx(1) for column in ("change", "emission") for c in got[column])
    forward = agents.hmm_forward(spark, small_dir).toPandas()
    assert forward["log_likelihood"].sum() == pytest.approx(likelihood[0])
    assert not forward.duplicated(["agent_id", "episode_id"]).any()


def test_policy_in_a_world_solved_by_hand(spark, small_dir):
    # action 1 leads from 0 to 1 or back to 0; in 1, action 0 wins in half of the cases and loses or goes back otherwise
    world = pd.DataFrame([(0, 1, 1.0, False, 3), (0, 1, 0.0, False, 3), (0, 0, None, True, 9), (1, 0, None, True, 2), (1, 0, None, False, 1), (1, 0, 0.0, False, 1)],
                         columns=["state", "action", "next_state", "won", "n"])
    # from 0: s0 = s0/2 + s1/2, s1 = 1/2 + s0/4, so s0 = 2/3
    pct, length = X.policy_outcome(world, {0: 1}, max_moves=2000)
    assert pct == pytest.approx(100 * 2 / 3)
    # times of success: m0 = s0 + (m0 + m1) / 2, m1 = s1 + m0 / 4, with s0 = s1 = 2/3, so m0 = 8/3
    assert length == pytest.approx((8 / 3) / (2 / 3))
    assert X.policy_outcome(world, {0: 1}, max_moves=2) == pytest.approx((25.0, 2.0))
    assert X.policy_outcome(world, {0: 3}) == (0.0, None) == X.policy_outcome(world.iloc[:0], {})
    got = {r["policy"]: r for r in agents.agent_policy_evaluation(spark, small_dir).collect()}
    assert set(got) == {"q", "sarsa"} and all(0 <= r["success_pct"] <= 100 for r in got.values())
