"""PageRank variants and per-agent replay against plain NumPy / Python versions."""

import os

import numpy as np
import pytest

from classica.operators import experience as X
from classica.plans import agents
from classica.sources.tables import read_table
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _graph(sf):
    e = duck(sf, """select src, dst, sum(weight) as w from graph_edges
                    where weight is not null and weight > 0 and src <> dst group by all""")
    v = duck(sf, "select vertex_id from graph_vertices union select src from graph_edges "
                 "where weight > 0 and src <> dst union select dst from graph_edges where weight > 0 and src <> dst")
    ids = sorted(int(x) for x in v["vertex_id"])
    pos = {x: i for i, x in enumerate(ids)}
    n = len(ids)
    W = np.zeros((n, n))
    for s, d, w in zip(e["src"], e["dst"], e["w"]):
        W[pos[int(s)], pos[int(d)]] += w
    out = W.sum(1)
    P = np.divide(W, out[:, None], out=np.zeros_like(W), where=out[:, None] > 0)
    return ids, P, out == 0


def test_td_replay_matches_python(spark, sf):
    trans = X.build_transitions(read_table(spark, sf, "agent_log")).rows.toPandas()
    trans = trans.sort_values(["agent_id", "event_ts", "episode_id", "step"])
    want = {}
    for agent, g in trans.groupby("agent_id"):
        Q, U = {}, {}
        for r in g.itertuples():
            s, a = int(r.state), int(r.action)
            if r.done:
                target = r.reward
            else:
                target = r.reward + 0.9 * max(Q.get((int(r.next_state), b), 0.0) for b in range(4))
            Q[(s, a)] = Q.get((s, a), 0.0) + 0.5 * (target - Q.get((s, a), 0.0))
            U[(s, a)] = U.get((s, a), 0) + 1
        for k in U:
            want[(int(agent), *k)] = (U[k], Q[k])
    got = agents.agent_td_replay(spark, sf).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        u, q = want[(int(r.agent_id), int(r.state), int(r.action))]
        assert r.updates == u
        assert r.q == pytest.approx(q, abs=1e-12)


def test_transitions_count_each_log_id_once(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 5, 1)

    def row(log_id, step, state, action, reward, done, arrived):
        return (log_id, 1, 10, step, state, action, reward, done, "p", t0 + dt.timedelta(seconds=step),
                t0 + dt.timedelta(seconds=arrived))

    # made-up log rows: log 2 is delivered again later, claiming step 2 with other content
    rows = [row(1, 0, 0, 2, 0.0, False, 1), row(2, 1, 1, 1, 0.0, False, 2), row(3, 2, 9, None, None, True, 3),
            row(2, 2, 5, 3, 0.0, False, 50)]
    log = spark.createDataFrame(rows, "log_id long, agent_id long, episode_id long, step int, state int, action int, "
                                      "reward double, done boolean, policy string, event_ts timestamp, "
                                      "arrived_ts timestamp")
    got = sorted((r["step"], r["state"], r["next_state"]) for r in X.build_transitions(log).rows.collect())
    assert got == [(0, 0, 1), (1, 1, 9)]


def test_repeated_steps_over_the_log_start_from_stored_tables(spark, small_dir):
    for job in (agents.epsilon_greedy_actions, agents.learning_curve):
        assert not [f for f in job(spark, small_dir).inputFiles() if "agent_log" in f]
