"""How agents work: stretches of continuous work, handovers between them, and the accounts they have."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import minutes_between
from tallyframe.functions.text import strip_domains, whole_number
from tallyframe.operators.calendar import previous_in_time
from tallyframe.plans import rules
from tallyframe.session import checkpoint_dir, prepare
from tallyframe.sources.tables import read_table


def agent_work_sessions(
    agents: DataFrame, admins: DataFrame, ticket_messages: DataFrame, task_logs: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Stretches of work per agent, from messages and task logs with no pause longer than ``gap_minutes``.

    Time is cut into slots as long as the gap.  Whatever an agent does in one
    slot is one session, so activities are reduced to one row for each agent
    and slot, before the shuffle already; sessions are then put together from
    slots.  An account that writes a tenth of all messages has no more slots
    than any other.
    """
    people = agents.select("login", F.lower("email").alias("email")).distinct()
    writers = admins.select("admin_id", F.lower("email").alias("email")).join(people, "email").select("login", "admin_id")
    messages = (
        ticket_messages.select("message_id", "message_created_at", whole_number("author_id").alias("admin_id"))
        .join(writers, "admin_id")
        .dropDuplicates(["message_id", "login"])
        .select("login", F.col("message_created_at").alias("at"), F.lit(1).alias("message"))
    )
    logs = (
        task_logs.select(F.lower("author_email").alias("email"), F.col("created").alias("at")).join(people, "email").select("login", "at", F.lit(0).alias("message"))
    )
    gap = gap_minutes * 60_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "at")
    slots = (
        messages.union(logs)
        .groupBy("login", F.floor(micros / F.lit(max(gap, 1))).alias("slot") if gap else micros.alias("slot"))
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.sum("message").alias("messages"), F.sum(1 - F.col("message")).alias("task_logs"))
    )
    w = Window.partitionBy("login").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("end").over(w), F.col("start"))
    begins = F.when(F.coalesce(pause > gap, F.lit(True)), 1).otherwise(0)
    numbered = slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(w))
    sessions = numbered.groupBy("login", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("messages").alias("messages"), F.sum("task_logs").alias("task_logs")
    )
    return sessions.select(
        "login", "session_start", "session_end", minutes_between("session_start", "session_end").alias("minutes"), "messages", "task_logs"
    )


AGENT_WORK_SESSIONS_SQL = """
WITH g AS (SELECT DISTINCT login, lower(email) AS email FROM agents),
a AS (SELECT login, message_created_at AS t, 1 AS m FROM (SELECT DISTINCT message_id, author_id, message_created_at FROM ticket_messages) x
      JOIN admins d ON d.admin_id = TRY_CAST(x.author_id AS BIGINT) JOIN g ON g.email = lower(d.email)
      UNION ALL SELECT login, created, 0 FROM task_logs JOIN g ON g.email = lower(author_email)),
b AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM a WINDOW w AS (PARTITION BY login ORDER BY t)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY login ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM b)
SELECT login, min(t) AS session_start, max(t) AS session_end, (epoch_us(max(t)) - epoch_us(min(t))) / 60000000.0 AS minutes,
       CAST(sum(m) AS BIGINT) AS messages, CAST(sum(1 - m) AS BIGINT) AS task_logs
FROM s GROUP BY login, n
"""


def agent_work_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return agent_work_sessions(*(read_table(spark, data_dir, t) for t in ("agents", "admins", "ticket_messages", "task_logs")))


#: Share of a login's score that it passes on; the rest is spread evenly.
DAMPING = 0.85


def task_handovers(task_logs: DataFrame, domains: Sequence[str] = rules.DEFAULT_DOMAINS) -> DataFrame:
    """``(giver, taker, handovers)``: how often a task's log by one login is followed by one of another."""
    login = strip_domains(F.lower("author_email"), domains)
    logs = task_logs.filter(F.col("author_email") != "system").select("task_id", "created", login.alias("login")).filter("login <> 'system'")
    steps = previous_in_time(logs, ["task_id"], "created", "login")
    return steps.filter("prev_login <> login").groupBy(F.col("prev_login").alias("giver"), F.col("login").alias("taker")).agg(F.count(F.lit(1)).alias("handovers"))


def task_handover_rank(
    task_logs: DataFrame, domains: Sequence[str] = rules.DEFAULT_DOMAINS, tolerance: float = 1e-6
) -> DataFrame:
    """Agents ranked by the task work handed over to them; a handover from a sought-after agent weighs more.

    Each login passes :data:`DAMPING` of its score on to those it hands tasks
    to, in proportion to the handovers, and the rest to all alike; so does
    the whole score of logins that never hand over.  Scores are computed by
    iteration until none changes by more than ``tolerance`` of itself.  Every
    round stores its scores in the checkpoint folder, so the plan stays short
    and a lost executor costs one round.  Scores sum to 1.
    """
    checkpoint_dir(task_logs.sparkSession)
    moves = task_handovers(task_logs, domains).checkpoint(eager=True)
    ends = moves.select(F.col("giver").alias("login"), F.col("handovers").alias("given"), F.lit(0).alias("taken")).union(
        moves.select("taker", F.lit(0), "handovers")
    )
    logins = ends.groupBy("login").agg(F.sum("given").alias("given"), F.sum("taken").alias("taken")).checkpoint(eager=True)
    count, silent = logins.agg(F.count(F.lit(1)), F.count_if(F.col("given") == 0)).first()
    # A login's own row carries its score along, so that one join and one sum make a round.
    own = logins.select(F.col("login").alias("giver"), F.col("login").alias("taker"), F.lit(None).cast("double").alias("share"), (F.col("given") > 0).alias("gives"))
    shares = moves.join(logins.select(F.col("login").alias("giver"), "given"), "giver").select("giver", "taker", (F.col("handovers") / F.col("given")).alias("share"), F.lit(None).cast("boolean").alias("gives"))
    links = shares.union(own).checkpoint(eager=True)
    scores = logins.select("login", F.lit(1.0 / max(count, 1)).alias("score"))
    unspent, change = silent / max(count, 1), 1.0 if count else 0.0
    while change > tolerance:
        even = (1 - DAMPING + DAMPING * unspent) / count
        passed_on = F.coalesce(F.sum(F.col("share") * F.col("score")), F.lit(0.0))
        scores = (
            links.join(scores.select(F.col("login").alias("giver"), "score"), "giver")
            .groupBy(F.col("taker").alias("login"))
            .agg((F.lit(even) + DAMPING * passed_on).alias("score"), F.max(F.when(F.col("share").isNull(), F.col("score"))).alias("before"), F.max("gives").alias("gives"))
            .checkpoint(eager=True)
        )
        unspent, change = scores.agg(
            F.coalesce(F.sum(F.when(~F.col("gives"), F.col("score"))), F.lit(0.0)), F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))
        ).first()
    return logins.join(scores.select("login", "score"), "login").select("login", "given", "taken", "score")


def task_handover_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return task_handover_rank(read_table(spark, data_dir, "task_logs"))


def login_of(address: Column, domains: Sequence[str]) -> Column:
    """The login before one of the ``domains`` at the end of an address, lower-cased; NULL for any other address."""
    lower, found = F.lower(address), None
    for domain in sorted(domains, key=len, reverse=True):
        ends = F.endswith(lower, F.lit(domain.lower()))
        login = F.left(lower, F.length(lower) - len(domain))
        found = F.when(ends, login) if found is None else found.when(ends, login)
    return found


def staff_accounts(
    agents: DataFrame,
    gusers: DataFrame,
    admins: DataFrame,
    agent_shifts: DataFrame,
    task_logs: DataFrame,
    domains: Sequence[str] = rules.DEFAULT_DOMAINS,
) -> DataFrame:
    """Every staff login across five systems and where it is known, to find people whose work no report credits.

    All five tables are stacked and counted in one aggregation, which
    combines before the shuffle, so the logs of a busy login do not meet.
    """
    none = F.lit(None)

    def known(table: DataFrame, address: str, kind: str, account: Column = none, end: Column = none) -> DataFrame:
        login = login_of(F.col(address), domains)
        return table.select(login.alias("login"), F.lit(kind).alias("kind"), account.cast("bigint").alias("account"), end.cast("date").alias("end"))

    rows = known(agents, "email", "agent", end=F.col("end_date"))
    for other in (
        known(gusers, "email", "guser", F.col("id")),
        known(admins, "email", "admin", F.col("admin_id")),
        known(agent_shifts, "agent_email", "shift"),
        known(task_logs, "author_email", "log"),
    ):
        rows = rows.union(other)

    def accounts(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("account"))))

    return (
        rows.filter(F.col("login").isNotNull())
        .groupBy("login")
        .agg(
            F.max(F.col("kind") == "agent").alias("in_agents"),
            F.max("end").alias("end_date"),
            accounts("guser").alias("guser_ids"),
            accounts("admin").alias("admin_ids"),
            F.count_if(F.col("kind") == "shift").alias("shift_rows"),
            F.count_if(F.col("kind") == "log").alias("task_log_rows"),
        )
    )


STAFF_ACCOUNTS_SQL = r"""
WITH r AS (SELECT email AS e, 'agent' AS k, NULL::BIGINT AS i, end_date FROM agents
  UNION ALL SELECT email, 'guser', id, NULL FROM gusers UNION ALL SELECT email, 'admin', admin_id, NULL FROM admins
  UNION ALL SELECT agent_email, 'shift', NULL, NULL FROM agent_shifts UNION ALL SELECT author_email, 'log', NULL, NULL FROM task_logs)
SELECT regexp_replace(lower(e), '@(corp|desk)\.test$', '') AS login, bool_or(k = 'agent') AS in_agents, max(end_date) AS end_date,
       list_sort(coalesce(list(DISTINCT i) FILTER (WHERE k = 'guser'), [])) AS guser_ids,
       list_sort(coalesce(list(DISTINCT i) FILTER (WHERE k = 'admin'), [])) AS admin_ids,
       count(*) FILTER (WHERE k = 'shift') AS shift_rows, count(*) FILTER (WHERE k = 'log') AS task_log_rows
FROM r WHERE lower(e) LIKE '%@corp.test' OR lower(e) LIKE '%@desk.test' GROUP BY 1
"""


def staff_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return staff_accounts(*(read_table(spark, data_dir, t) for t in ("agents", "gusers", "admins", "agent_shifts", "task_logs")))
