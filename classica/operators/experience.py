"""Logged experience of agents: deduplication, transitions, episode outcomes, action values.

The experience log is large and skewed (one agent may hold a large share of
rows), so everything keyed by agent is either a partially aggregated groupBy,
a window over small (agent, episode) groups, or a bucketed exact rank. The
learned action values live on a fixed state x action space, so the
compressed transition counts (bounded by states x actions x next states, not
by the log length) are what reaches the driver for the synchronous sweeps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classica.core.guards import collect_bounded
from classica.core.hashing import HASH_SCALE, seeded_hash
from classica.core.ranking import bucket_count, exact_running, range_bucket

N_ACTIONS = 4
ALPHA = 0.5
GAMMA = 0.9
MAX_COMPRESSED_ROWS = 5_000_000

LOG_COLS = ["log_id", "agent_id", "episode_id", "step", "state", "action", "reward", "done", "event_ts", "arrived_ts"]


def valid_action(col="action"):
    return F.col(col).between(0, N_ACTIONS - 1)


def dedupe_steps(log: DataFrame) -> DataFrame:
    """One row per (agent, episode, step): the lowest log_id, its earliest delivery.

    Deliveries are first reduced to one per log_id (the earliest arrival),
    since a repeated log_id is not promised to repeat its agent or episode.
    Repartitioning by (agent, episode) then makes the step grouping and the
    later per-episode window share one shuffle; episodes are small, so no task
    gets a hot group even when one agent dominates.
    """
    parts = log.sparkSession.conf.get("spark.sql.shuffle.partitions")
    cols = [c for c in LOG_COLS if c not in ("agent_id", "episode_id", "step")]
    return (
        dedupe_deliveries(log)
        .select(*LOG_COLS)
        .repartition(int(parts), "agent_id", "episode_id")
        .groupBy("agent_id", "episode_id", "step")
        .agg(F.min_by(F.struct(*cols), F.struct("log_id", "arrived_ts")).alias("r"))
        .select("agent_id", "episode_id", "step", "r.*")
    )


def dedupe_deliveries(log: DataFrame) -> DataFrame:
    """One row per log_id (its earliest delivery)."""
    cols = [c for c in LOG_COLS if c != "log_id"]
    return log.groupBy("log_id").agg(F.min_by(F.struct(*cols), F.col("arrived_ts")).alias("r")).select("log_id", "r.*")


@dataclass
class Transitions:
    rows: DataFrame
    quarantine: DataFrame
    steps: DataFrame  # what both are made from; worth caching when both are used


def move_reason():
    return (
        F.when(F.col("action").isNotNull() & ~valid_action(), F.lit("unknown_action"))
        .when(valid_action() & F.col("reward").isNull(), F.lit("null_reward"))
    )


def build_transitions(log: DataFrame) -> Transitions:
    """(agent, episode, step, s, a, r, s', a', done, event_ts, log_id) for moves with a step + 1 row."""
    steps = dedupe_steps(log)
    w = Window.partitionBy("agent_id", "episode_id").orderBy("step")
    paired = steps.select(
        "*",
        F.lead("step").over(w).alias("_nstep"),
        F.lead("state").over(w).alias("next_state"),
        F.lead("action").over(w).alias("_nact"),
    )
    is_move = valid_action() & F.col("reward").isNotNull()
    rows = paired.where(is_move & (F.col("_nstep") == F.col("step") + 1)).select(
        "agent_id", "episode_id", "step", "state", "action", "reward", "next_state",
        F.when(valid_action("_nact"), F.col("_nact")).alias("next_action"),
        "done", "event_ts", "log_id",
    )
    quarantine = steps.withColumn("reason", move_reason()).where(F.col("reason").isNotNull()).select(
        "log_id", "agent_id", "episode_id", "step", "reason"
    )
    return Transitions(rows, quarantine, steps)


def episodes(log: DataFrame) -> DataFrame:
    """Per (agent, episode): first event time, length (rows with an action) and success."""
    rows = dedupe_deliveries(log)
    return rows.groupBy("agent_id", "episode_id").agg(
        F.min("event_ts").alias("first_ts"),
        F.count("action").alias("length"),
        F.max(F.coalesce(F.col("reward") == 1.0, F.lit(False))).alias("success"),
    )


def episode_outcomes(eps: DataFrame) -> DataFrame:
    return eps.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(F.col("success").cast("long")).alias("successes"),
        F.avg(F.when(F.col("success"), F.col("length"))).alias("mean_success_length"),
    ).select(
        "agent_id", F.col("episodes").cast("long"), F.col("successes").cast("long"),
        (F.lit(100.0) * F.col("successes") / F.col("episodes")).alias("success_pct"),
        F.col("mean_success_length").cast("double"),
    )


def number_episodes(eps: DataFrame, sums: dict | None = None) -> DataFrame:
    """0-based `episode_index` per agent by (first_ts, episode_id), with running sums.

    The rank is bucketed by time, so a dominant agent's episodes are spread over tasks.
    """
    n = eps.count()
    withus = eps.withColumn("_us", F.unix_micros("first_ts"))
    bucket = range_bucket(withus, "_us", bucket_count(n, 500_000))
    out = exact_running(withus, ["first_ts", "episode_id"], bucket, by=["agent_id"], sums=sums, rank_col="episode_index")
    return out.drop("_us")


def learning_curve(eps: DataFrame, window: int = 100) -> DataFrame:
    """Running and moving-window success rate and successful length per agent's episode sequence."""
    sl = F.when(F.col("success"), F.col("length")).otherwise(0).cast("long")
    numbered = number_episodes(
        eps, sums={"_cs": F.col("success").cast("long"), "_cl": sl}
    ).withColumn("episode_no", F.col("episode_index") + 1)
    back = numbered.select(
        "agent_id", (F.col("episode_no") + window).alias("episode_no"),
        F.col("_cs").alias("_cs_back"), F.col("_cl").alias("_cl_back"),
    )
    j = numbered.join(back, ["agent_id", "episode_no"], "left")
    cs_w = F.col("_cs") - F.coalesce("_cs_back", F.lit(0))
    cl_w = F.col("_cl") - F.coalesce("_cl_back", F.lit(0))
    n_w = F.least(F.col("episode_no"), F.lit(window))
    return j.select(
        "agent_id", F.col("episode_no").cast("long"), "success",
        (F.col("_cs") / F.col("episode_no")).alias("running_rate"),
        (cs_w / n_w).alias("window_rate"),
        F.when(cs_w > 0, cl_w / cs_w).alias("window_length"),
    )


def _compress(trans: DataFrame, sarsa: bool):
    keys = ["state", "action", "next_state", "done"] + (["next_action"] if sarsa else [])
    t = trans
    if sarsa:
        t = t.where(F.col("done") | F.col("next_action").isNotNull())
    agg = t.groupBy(*keys).agg(F.avg("reward").alias("reward"), F.count(F.lit(1)).alias("n"))
    rows = collect_bounded(agg, MAX_COMPRESSED_ROWS, "compressed transitions")
    return pd.DataFrame([r.asDict() for r in rows], columns=keys + ["reward", "n"])


def synchronous_sweeps(trans: DataFrame, sarsa: bool = False, sweeps: int = 50, alpha: float = ALPHA,
                       gamma: float = GAMMA):
    """Synchronous Q-learning or SARSA sweeps over the pooled transitions.

    Returns a pandas frame (state, action, visits, q, greedy) for visited pairs.
    """
    comp = _compress(trans, sarsa)
    if comp.empty:
        return pd.DataFrame(columns=["state", "action", "visits", "q", "greedy"])
    states = sorted(set(comp["state"].astype(int)) | set(comp["next_state"].astype(int)))
    index = {s: i for i, s in enumerate(states)}
    si = comp["state"].map(index).to_numpy()
    ai = comp["action"].astype(int).to_numpy()
    ni = comp["next_state"].map(index).to_numpy()
    r = comp["reward"].astype(float).to_numpy()
    done = comp["done"].astype(bool).to_numpy()
    w = comp["n"].astype(float).to_numpy()
    na = comp["next_action"].fillna(0).astype(int).to_numpy() if sarsa else None
    pair = si * N_ACTIONS + ai
    n_pairs = len(states) * N_ACTIONS
    visits = np.bincount(pair, weights=w, minlength=n_pairs)
    Q = np.zeros((len(states), N_ACTIONS))
    for _ in range(sweeps):
        if sarsa:
            nxt = np.where(done, 0.0, Q[ni, np.where(done, 0, na)])
        else:
            nxt = np.where(done, 0.0, Q[ni].max(axis=1))
        target = r + gamma * nxt
        sums = np.bincount(pair, weights=w * target, minlength=n_pairs)
        mean_t = np.divide(sums, visits, out=np.zeros(n_pairs), where=visits > 0)
        flat = Q.reshape(-1)
        flat = np.where(visits > 0, flat + alpha * (mean_t - flat), flat)
        Q = flat.reshape(len(states), N_ACTIONS)
    greedy_action = np.argmax(Q, axis=1)
    out = []
    for s in states:
        i = index[s]
        for a in range(N_ACTIONS):
            v = visits[i * N_ACTIONS + a]
            if v > 0:
                out.append((int(s), a, int(v), float(Q[i, a]), bool(greedy_action[i] == a)))
    return pd.DataFrame(out, columns=["state", "action", "visits", "q", "greedy"])


def greedy_policy(q: pd.DataFrame) -> dict:
    """state -> lowest action at the state's maximum over all actions (missing = 0)."""
    pol = {}
    for s, grp in q.groupby("state"):
        vals = np.zeros(N_ACTIONS)
        for a, v in zip(grp["action"], grp["q"]):
            vals[int(a)] = v
        pol[int(s)] = int(np.argmax(vals))
    return pol


def world_table(trans: DataFrame) -> pd.DataFrame:
    """How often each (state, action) led to each next state, to an end, and to an end with reward 1."""
    won = F.col("done") & (F.col("reward") == 1)
    counts = trans.groupBy("state", "action", F.when(~F.col("done"), F.col("next_state")).alias("next_state"), won.alias("won")).agg(F.count("*").alias("n"))
    rows = collect_bounded(counts, MAX_COMPRESSED_ROWS, "transitions by state and action")
    return pd.DataFrame([tuple(r) for r in rows], columns=["state", "action", "next_state", "won", "n"])


def policy_outcome(world: pd.DataFrame, policy: dict, start: int = 0, max_moves: int = 100) -> tuple[float, float | None]:
    """Success rate in percent and expected length of successful episodes of a policy; states without one take action 0.

    The probabilities of being in each state are carried through the moves, so
    the results are expectations, not averages over simulated episodes.
    """
    taken = world[world["action"] == world["state"].map(policy).fillna(0)]
    share = (taken["n"] / taken.groupby("state")["n"].transform("sum")).to_numpy(float)
    states = pd.Index(sorted({start, *taken["state"], *taken["next_state"].dropna()}))
    origin, goes_on = states.get_indexer(taken["state"]), taken["next_state"].notna().to_numpy()
    target, won = states.get_indexer(taken["next_state"][goes_on]), taken["won"].to_numpy(bool)
    here = (states == start).astype(float)
    success = length = 0.0
    for move in range(1, max_moves + 1):
        flow = here[origin] * share
        success += flow[won].sum()
        length += move * flow[won].sum()
        here = np.bincount(target, weights=flow[goes_on], minlength=len(states))
    return 100.0 * min(1.0, float(success)), float(length / success) if success > 0 else None


def successor_table(trans: DataFrame) -> dict:
    """(s, a) -> (most frequent next_state, lowest on ties; majority done flag for it)."""
    agg = trans.groupBy("state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("done").cast("long")).alias("n_done")
    )
    best = agg.groupBy("state", "action").agg(
        F.min_by(F.struct("next_state", "n", "n_done"), F.struct(-F.col("n"), F.col("next_state"))).alias("b")
    )
    rows = collect_bounded(best.select("state", "action", "b.*"), MAX_COMPRESSED_ROWS, "successor table")
    return {(int(r["state"]), int(r["action"])): (int(r["next_state"]), 2 * int(r["n_done"]) > int(r["n"])) for r in rows}


def greedy_path(policy: dict, successors: dict, start: int = 0, max_moves: int = 64):
    path, seen, s = [], {start}, start
    for move in range(1, max_moves + 1):
        a = policy.get(s, 0)
        if (s, a) not in successors:
            break
        nxt, done = successors[(s, a)]
        path.append((move, s, a, nxt, done))
        if done or nxt in seen:
            break
        seen.add(nxt)
        s = nxt
    return path


def epsilon_greedy(trans: DataFrame, eps_index: DataFrame, policy: dict, decay: float = 0.001,
                   explore_seed: int = 42, action_seed: int = 43) -> DataFrame:
    """The epsilon-greedy choice for every logged move, epsilon decaying with the episode index."""
    pol = F.create_map(*[x for s, a in sorted(policy.items()) for x in (F.lit(int(s)), F.lit(int(a)))]) if policy else None
    greedy = F.coalesce(pol[F.col("state")], F.lit(0)) if pol is not None else F.lit(0)
    j = trans.join(eps_index.select("agent_id", "episode_id", "episode_index"), ["agent_id", "episode_id"])
    eps = F.greatest(F.lit(1.0) - F.lit(decay) * F.col("episode_index"), F.lit(0.0))
    u = seeded_hash(explore_seed, "log_id").cast("double") / F.lit(HASH_SCALE)
    explored = u < eps
    chosen = F.when(explored, F.pmod(seeded_hash(action_seed, "log_id"), F.lit(N_ACTIONS))).otherwise(greedy)
    return j.select(
        "agent_id", "episode_id", "step", eps.alias("epsilon"), explored.alias("explored"), chosen.cast("int").alias("chosen")
    )


REPLAY_SCHEMA = T.StructType([
    T.StructField("agent_id", T.LongType()), T.StructField("state", T.IntegerType()),
    T.StructField("action", T.IntegerType()), T.StructField("updates", T.LongType()), T.StructField("q", T.DoubleType()),
])


def replay_partition(method: str = "q", alpha: float = ALPHA, gamma: float = GAMMA):
    """A mapInPandas function replaying sorted transitions one at a time, one Q table per agent.

    Rows arrive sorted by (agent, event order); only the current agent's table
    is held, so memory is bounded by the state space, not by the agent's length.
    """
    def run(batches):
        cur, Q, U = None, None, None

        def emit(agent, Q, U):
            rows = [(agent, s, a, int(U[(s, a)]), float(Q.get((s, a), 0.0))) for (s, a) in sorted(U)]
            return pd.DataFrame(rows, columns=[f.name for f in REPLAY_SCHEMA.fields])

        for pdf in batches:
            agents = pdf["agent_id"].to_numpy()
            st = pdf["state"].to_numpy()
            ac = pdf["action"].to_numpy()
            rw = pdf["reward"].to_numpy()
            ns = pdf["next_state"].to_numpy()
            na = pdf["next_action"].to_numpy()
            dn = pdf["done"].to_numpy()
            for i in range(len(pdf)):
                agent = int(agents[i])
                if agent != cur:
                    if cur is not None and U:
                        yield emit(cur, Q, U)
                    cur, Q, U = agent, {}, {}
                s, a, done = int(st[i]), int(ac[i]), bool(dn[i])
                if done:
                    target = float(rw[i])
                elif method == "sarsa":
                    if pd.isna(na[i]):
                        continue
                    target = float(rw[i]) + gamma * Q.get((int(ns[i]), int(na[i])), 0.0)
                else:
                    n_s = int(ns[i])
                    target = float(rw[i]) + gamma * max(Q.get((n_s, b), 0.0) for b in range(N_ACTIONS))
                old = Q.get((s, a), 0.0)
                Q[(s, a)] = old + alpha * (target - old)
                U[(s, a)] = U.get((s, a), 0) + 1
        if cur is not None and U:
            yield emit(cur, Q, U)

    return run


def td_replay(trans: DataFrame, method: str = "q") -> DataFrame:
    """Per-agent sequential TD replay in (event_ts, episode_id, step) order."""
    parts = int(trans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        trans.select("agent_id", "event_ts", "episode_id", "step", "state", "action", "reward", "next_state",
                     "next_action", "done")
        .repartition(parts, "agent_id")
        .sortWithinPartitions("agent_id", "event_ts", "episode_id", "step")
    )
    return ordered.mapInPandas(replay_partition(method), REPLAY_SCHEMA)
