"""Synchronous sweeps, greedy paths and epsilon-greedy decisions against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from classica.operators import experience as X
from classica.plans import agents
from classica.sources.tables import read_table
from tests.helpers import h
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def transitions(spark, sf):
    return X.build_transitions(read_table(spark, sf, "agent_log")).rows.toPandas()


def sweeps(trans, sarsa, n=50, alpha=0.5, gamma=0.9):
    rows = []
    for r in trans.itertuples():
        if sarsa and not r.done and (r.next_action is None or r.next_action != r.next_action):
            continue
        rows.append((int(r.state), int(r.action), float(r.reward), int(r.next_state), bool(r.done),
                     None if (r.next_action is None or r.next_action != r.next_action) else int(r.next_action)))
    by_pair = defaultdict(list)
    for row in rows:
        by_pair[(row[0], row[1])].append(row)
    Q = defaultdict(float)
    for _ in range(n):
        new = dict(Q)
        for pair, items in by_pair.items():
            targets = []
            for s, a, rew, ns, done, na in items:
                if done:
                    targets.append(rew)
                elif sarsa:
                    targets.append(rew + gamma * Q[(ns, na)])
                else:
                    targets.append(rew + gamma * max(Q[(ns, b)] for b in range(4)))
            new[pair] = Q[pair] + alpha * (sum(targets) / len(targets) - Q[pair])
        Q = defaultdict(float, new)
    greedy = {}
    for s in {p[0] for p in by_pair}:
        vals = [Q[(s, b)] for b in range(4)]
        greedy[s] = vals.index(max(vals))
    return {p: (len(items), Q[p], greedy[p[0]] == p[1]) for p, items in by_pair.items()}, greedy


@pytest.mark.parametrize("sarsa", [False, True])
def test_sweeps_match_python(spark, sf, transitions, sarsa):
    want, _ = sweeps(transitions, sarsa)
    job = agents.agent_sarsa if sarsa else agents.agent_q_learning
    got = {(r["state"], r["action"]): (r["visits"], r["q"], r["greedy"]) for r in job(spark, sf).collect()}
    assert set(got) == set(want)
    for k, (v, q, g) in want.items():
        assert got[k][0] == v and got[k][1] == pytest.approx(q, abs=1e-12) and got[k][2] == g


def test_greedy_path_matches_python(spark, sf, transitions):
    _, greedy = sweeps(transitions, False)
    counts = Counter((int(r.state), int(r.action), int(r.next_state)) for r in transitions.itertuples())
    dones = Counter((int(r.state), int(r.action), int(r.next_state)) for r in transitions.itertuples() if r.done)
    succ = {}
    for (s, a, ns), c in counts.items():
        best = succ.get((s, a))
        if best is None or (c, -ns) > (best[1], -best[0]):
            succ[(s, a)] = (ns, c)
    path, seen, s = [], {0}, 0
    for move in range(1, 65):
        a = greedy.get(s, 0)
        if (s, a) not in succ:
            break
        ns, c = succ[(s, a)]
        done = 2 * dones[(s, a, ns)] > c
        path.append((move, s, a, ns, done))
        if done or ns in seen:
            break
        seen.add(ns)
        s = ns
    got = [tuple(r) for r in agents.agent_greedy_paths(spark, sf).orderBy("move").collect()]
    assert got == path


def test_epsilon_greedy_matches_python(spark, sf, transitions):
    _, greedy = sweeps(transitions, False)
    eps = duck(sf, """
        with d as (select * from agent_log qualify row_number() over (partition by log_id order by arrived_ts) = 1),
        e as (select agent_id, episode_id, min(event_ts) as t from d group by all)
        select agent_id, episode_id,
               row_number() over (partition by agent_id order by t, episode_id) - 1 as e from e""")
    index = {(int(a), int(b)): int(c) for a, b, c in zip(eps.agent_id, eps.episode_id, eps.e)}
    got = {(r["agent_id"], r["episode_id"], r["step"]): r for r in agents.epsilon_greedy_actions(spark, sf).collect()}
    assert len(got) == len(transitions)
    for r in transitions.itertuples():
        e = max(1 - 0.001 * index[(int(r.agent_id), int(r.episode_id))], 0.0)
        explored = h(42, int(r.log_id)) / 2 ** 60 < e
        chosen = h(43, int(r.log_id)) % 4 if explored else greedy.get(int(r.state), 0)
        g = got[(int(r.agent_id), int(r.episode_id), int(r.step))]
        assert g["epsilon"] == pytest.approx(e) and g["explored"] == explored and g["chosen"] == chosen
