"""Jobs over the agents' experience log: transitions, outcomes, curves and action values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.core.session import fresh_output
from classica.operators import experience as X
from classica.operators import hidden_modes as H
from classica.sources.tables import read_table

Q_SCHEMA = "state int, action int, visits long, q double, greedy boolean"


def _log(spark, sf_dir):
    return read_table(spark, sf_dir, "agent_log")


def _write(spark, name, df):
    path = fresh_output(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicated moves paired with their next step; written as a table (quarantine beside it)."""
    t = X.build_transitions(_log(spark, sf_dir))
    path = fresh_output(spark, "transitions")
    t.steps.persist()
    try:
        t.rows.write.parquet(f"{path}/transitions")
        t.quarantine.write.parquet(f"{path}/quarantine")
    finally:
        t.steps.unpersist()
    return spark.read.parquet(f"{path}/transitions").drop("log_id")


def episode_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per agent: episodes, successes, success rate in percent and mean length of successful episodes."""
    return X.episode_outcomes(X.episodes(_log(spark, sf_dir)))


def learning_curve(spark: SparkSession, sf_dir: str, window: int = 100) -> DataFrame:
    """Running and moving-window success rate and successful length along each agent's episodes."""
    return X.learning_curve(_write(spark, "logged_episodes", X.episodes(_log(spark, sf_dir))), window)


def _q_table(spark, sf_dir, sarsa):
    trans = X.build_transitions(_log(spark, sf_dir)).rows
    q = X.synchronous_sweeps(trans, sarsa=sarsa)
    return trans, q


def _q_frame(spark, q):
    """The (small, state x action sized) Q table as a DataFrame."""
    if not len(q):
        return spark.createDataFrame([], Q_SCHEMA)
    return spark.createDataFrame(q.astype({"state": "int32", "action": "int32", "visits": "int64"}), Q_SCHEMA)


def agent_q_learning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Synchronous Q-learning sweeps over all agents' transitions; Q table and greedy flags written."""
    _, q = _q_table(spark, sf_dir, sarsa=False)
    df = _q_frame(spark, q)
    policy = X.greedy_policy(q) if len(q) else {}
    _write(spark, "q_learning_policy", spark.createDataFrame(sorted(policy.items()), "state int, action int"))
    return _write(spark, "q_learning", df)


def agent_sarsa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Synchronous SARSA sweeps with the logged next action."""
    _, q = _q_table(spark, sf_dir, sarsa=True)
    df = _q_frame(spark, q)
    return _write(spark, "sarsa", df)


def agent_greedy_paths(spark: SparkSession, sf_dir: str, start: int = 0, max_moves: int = 64) -> DataFrame:
    """Greedy path from the start state over the most frequent logged successors."""
    trans, q = _q_table(spark, sf_dir, sarsa=False)
    policy = X.greedy_policy(q)
    succ = X.successor_table(trans)
    path = X.greedy_path(policy, succ, start, max_moves)
    return spark.createDataFrame(path, "move int, state int, action int, next_state int, done boolean")


def epsilon_greedy_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The action an epsilon-greedy policy over the learned values takes at every logged move."""
    log = _log(spark, sf_dir)
    # both are read several times, and each time would shuffle the whole log again
    trans = _write(spark, "logged_transitions", X.build_transitions(log).rows)
    episodes = _write(spark, "logged_episodes", X.episodes(log))
    q = X.synchronous_sweeps(trans, sarsa=False)
    policy = X.greedy_policy(q)
    numbered = X.number_episodes(episodes)
    return X.epsilon_greedy(trans, numbered, policy)


def agent_td_replay(spark: SparkSession, sf_dir: str, method: str = "q") -> DataFrame:
    """Per-agent sequential replay of transitions in event order; written as a table."""
    trans = X.build_transitions(_log(spark, sf_dir)).rows
    return _write(spark, f"td_replay_{method}", X.td_replay(trans, method))


def agent_policy_evaluation(spark: SparkSession, sf_dir: str, start: int = 0, max_moves: int = 100) -> DataFrame:
    """Exact success rate and mean successful length of both learned policies in the world that the log describes."""
    trans = _write(spark, "evaluated_transitions", X.build_transitions(_log(spark, sf_dir)).rows)
    world = X.world_table(trans)
    rows = [(name, *X.policy_outcome(world, X.greedy_policy(X.synchronous_sweeps(trans, sarsa=name == "sarsa")), start, max_moves))
            for name in ("q", "sarsa")]
    return spark.createDataFrame(rows, "policy string, success_pct double, mean_success_length double")


def hmm_forward(spark: SparkSession, sf_dir: str, model: H.Model = H.MODES) -> DataFrame:
    """Likelihood, likeliest modes and expected time in each mode of every episode; expected counts are written beside it."""
    decoded = _write(spark, "hmm_forward", H.decode(H.action_sequences(_log(spark, sf_dir)), model))
    k, actions = model.emission.shape
    of_count = ([("start", i, None) for i in range(k)] + [("change", i, j) for i in range(k) for j in range(k)]
                + [("action", i, j) for i in range(k) for j in range(actions)])
    total = decoded.agg(*[F.coalesce(F.sum(F.get("counts", F.lit(i))), F.lit(0.0)) for i in range(len(of_count))]).first()
    _write(spark, "hmm_expected_counts", spark.createDataFrame(
        [(*of, float(n)) for of, n in zip(of_count, total, strict=True)], "kind string, mode int, other int, expected double"))
    return decoded.drop("counts")


def hmm_fit(spark: SparkSession, sf_dir: str, model: H.Model = H.MODES, rounds: int = 50) -> DataFrame:
    """The model of behaviour modes after every round of fitting it to all episodes; the last one is written as a table."""
    sequences = _write(spark, "hmm_sequences", H.action_sequences(_log(spark, sf_dir)))
    rows = [(r, mode, float(likelihood), float(m.start[mode]), m.change[mode].tolist(), m.emission[mode].tolist())
            for r, (likelihood, m) in enumerate(H.fit(sequences, model, rounds)) for mode in range(len(m.start))]
    history = spark.createDataFrame(rows, "round int, mode int, log_likelihood double, start double, change array<double>, emission array<double>")
    _write(spark, "hmm_model", history.where(F.col("round") == rounds).drop("round"))
    return history


# Reference SQL (DuckDB, tables as views) for the jobs above.

EPISODE_OUTCOMES_SQL = """
with d as (select * from agent_log qualify row_number() over (partition by log_id order by arrived_ts) = 1),
e as (select agent_id, episode_id, count(action) as len, bool_or(coalesce(reward = 1, false)) as success
      from d group by agent_id, episode_id)
select agent_id, count(*) as episodes, sum(success::int)::bigint as successes,
       100.0 * sum(success::int) / count(*) as success_pct,
       avg(case when success then len end)::double as mean_success_length
from e group by agent_id
"""

LEARNING_CURVE_SQL = """
with d as (select * from agent_log qualify row_number() over (partition by log_id order by arrived_ts) = 1),
e as (select agent_id, episode_id, min(event_ts) as first_ts, count(action) as len,
             bool_or(coalesce(reward = 1, false)) as success
      from d group by agent_id, episode_id),
n as (select *, row_number() over (partition by agent_id order by first_ts, episode_id) as episode_no from e)
select agent_id, episode_no, success,
       avg(success::int) over (partition by agent_id order by episode_no
                               rows between unbounded preceding and current row) as running_rate,
       avg(success::int) over (partition by agent_id order by episode_no
                               rows between 99 preceding and current row) as window_rate,
       sum(case when success then len else 0 end) over (partition by agent_id order by episode_no
                                                         rows between 99 preceding and current row)
         / nullif(sum(success::int) over (partition by agent_id order by episode_no
                                          rows between 99 preceding and current row), 0) as window_length
from n
"""

BUILD_TRANSITIONS_SQL = """
with d as (select * from agent_log qualify row_number() over (partition by log_id order by arrived_ts) = 1),
s as (select * from d qualify row_number() over (partition by agent_id, episode_id, step order by log_id) = 1),
p as (select *, lead(step) over w as nstep, lead(state) over w as nstate, lead(action) over w as nact
      from s window w as (partition by agent_id, episode_id order by step))
select agent_id, episode_id, step, state, action, reward, nstate as next_state,
       (case when nact between 0 and 3 then nact end)::int as next_action, done, event_ts
from p where action between 0 and 3 and reward is not null and nstep = step + 1
"""
