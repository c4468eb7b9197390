"""Support-team productivity: shift hours, meeting hours, task and ticket
credits, daily scores, the period report, and roster and calendar checks.

Stages feed each other as DataFrames::

    agent_shifts, agents ------------> agent_shift_hours ---------------+
    calendar_events, agents ---------> agent_meeting_hours_by_day ------+--> productivity_report
    support_tasks, task_logs, gusers -> task_credits ---+               |
    tickets, ticket_messages, admins -> ticket_credits -+-> daily_productivity
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_of, minutes_between, period_start
from tallyframe.functions.text import drop_suffix, normalised_code, starts_with, strip_domains, whole_number
from tallyframe.operators.attribution import allocate_proportionally, credit_events, weighted_score
from tallyframe.operators.calendar import densify_periods, period_spine
from tallyframe.operators.text import classify_by_rules
from tallyframe.operators.worktime import code_lookup, deduct_capped, hours_with_carry, remove_overlap, split_at_midnight, union_minutes
from tallyframe.plans import rules
from tallyframe.session import checkpoint_dir, fresh_run_dir, prepare, spread
from tallyframe.sources.sinks import path_exists, rows_not_in, write_partitions
from tallyframe.sources.tables import read_table


def distinct_agents(agents: DataFrame) -> DataFrame:
    """The agent directory with repeated rows counted once."""
    return agents.dropDuplicates()


def same_day_hours(code: Column, table: Mapping[str, Decimal] = rules.SHIFT_HOURS) -> Column:
    return code_lookup(code, table, Decimal("0"), "decimal(3,1)")


def carry_hours(code: Column, table: Mapping[str, Decimal] = rules.CARRY_HOURS) -> Column:
    return code_lookup(code, table, Decimal("0"), "decimal(3,1)")


# --------------------------------------------------------------------------- shifts


def agent_shift_hours(
    agent_shifts: DataFrame,
    agents: DataFrame,
    shift_hours: Mapping[str, Decimal] = rules.SHIFT_HOURS,
    carry: Mapping[str, Decimal] = rules.CARRY_HOURS,
) -> DataFrame:
    """Paid hours per roster row: the code's hours plus the previous day's night carry.

    Codes are upper-cased (not trimmed).  Each roster row meets every roster
    row of the same email on the previous day (or none), so a day after an
    edited day appears once per earlier row.  Only agents with an end date
    keep their rows, up to that date.
    """
    hours = hours_with_carry(
        agent_shifts, "agent_email", "date", F.upper(F.col("shift_type")), shift_hours, carry
    )
    team = distinct_agents(agents).filter(F.col("end_date").isNotNull()).select("login", "email", "end_date")
    rows = hours.join(team, (hours.agent_email == team.email) & (hours.date <= team.end_date))
    return rows.select("date", "login", "shift_type", F.col("hours").alias("shift_hours"))


AGENT_SHIFT_HOURS_SQL = """
WITH a AS (SELECT DISTINCT login, email, end_date FROM agents WHERE end_date IS NOT NULL),
s AS (SELECT *, CASE WHEN upper(shift_type) IN ('1','2','3','3C','CS1','CS2','CS3','FC1','FC1.5','FC2','FC2.5','FC3','FCW1','FCW3','IN','M','NS',
                    'PL1','PL2','TS1','TS2','W1','W1C','W2','WM') THEN 7.5
            WHEN upper(shift_type) IN ('A1','A2') THEN 4.5 WHEN upper(shift_type) IN ('N','WN') THEN 3.5 WHEN upper(shift_type) IN ('FCN','FCWN') THEN 3.0 ELSE 0 END AS same_day,
             CASE WHEN upper(shift_type) IN ('N','WN') THEN 4.0 WHEN upper(shift_type) IN ('FCN','FCWN') THEN 4.5 ELSE 0 END AS carry
      FROM agent_shifts)
SELECT s.date, a.login, s.shift_type, CAST(s.same_day + coalesce(p.carry, 0) AS DECIMAL(3,1)) AS shift_hours
FROM s JOIN a ON s.agent_email = a.email AND s.date <= a.end_date
LEFT JOIN s p ON p.agent_email = s.agent_email AND p.date = s.date - 1
"""


def agent_shift_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return agent_shift_hours(read_table(spark, data_dir, "agent_shifts"), read_table(spark, data_dir, "agents"))


def shift_hours_with_carry_days(
    agent_shifts: DataFrame,
    agents: DataFrame,
    shift_hours: Mapping[str, Decimal] = rules.SHIFT_HOURS,
    carry: Mapping[str, Decimal] = rules.CARRY_HOURS,
) -> DataFrame:
    """Hours per agent and day, including days that only receive night carry.

    Codes are trimmed and upper-cased and emails lower-cased; repeats then
    collapse.  Each roster row contributes its same-day hours to its date
    and its carry to the next date; one ``groupBy`` sums both, so no
    self-join is needed.  A NULL end date means still employed.
    """
    roster = agent_shifts.select(
        "date", F.lower("agent_email").alias("email"), normalised_code("shift_type").alias("code")
    ).distinct()
    today = roster.select("email", "date", "code", same_day_hours(F.col("code"), shift_hours).alias("hours"))
    nights = roster.select(
        "email",
        F.date_add("date", 1).alias("date"),
        F.lit(None).cast("string").alias("code"),
        carry_hours(F.col("code"), carry).alias("hours"),
    ).filter(F.col("hours") > 0)
    per_day = today.unionByName(nights).groupBy("email", "date").agg(
        F.sum("hours").cast("decimal(5,1)").alias("shift_hours"),
        F.sort_array(F.collect_set("code")).alias("shift_codes"),
    )
    team = distinct_agents(agents).select("login", F.lower("email").alias("email"), "end_date")
    joined = per_day.join(team, "email")
    return joined.filter(F.col("end_date").isNull() | (F.col("date") <= F.col("end_date"))).select(
        "login", "date", "shift_codes", "shift_hours"
    )


SHIFT_HOURS_WITH_CARRY_DAYS_SQL = """
WITH r AS (SELECT DISTINCT date, lower(agent_email) AS email, nullif(upper(trim(shift_type)), '') AS code FROM agent_shifts),
h AS (SELECT email, date, code, CASE WHEN code IN ('1','2','3','3C','CS1','CS2','CS3','FC1','FC1.5','FC2','FC2.5','FC3','FCW1','FCW3','IN','M','NS',
                    'PL1','PL2','TS1','TS2','W1','W1C','W2','WM') THEN 7.5
            WHEN code IN ('A1','A2') THEN 4.5 WHEN code IN ('N','WN') THEN 3.5 WHEN code IN ('FCN','FCWN') THEN 3.0 ELSE 0 END AS hours FROM r
      UNION ALL
      SELECT email, date + 1, NULL, CASE WHEN code IN ('N','WN') THEN 4.0 WHEN code IN ('FCN','FCWN') THEN 4.5 ELSE 0 END FROM r WHERE code IN ('N', 'WN', 'FCN', 'FCWN')),
d AS (SELECT email, date, CAST(sum(hours) AS DECIMAL(5,1)) AS shift_hours,
             list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL)) AS codes
      FROM h GROUP BY 1, 2),
a AS (SELECT DISTINCT login, lower(email) AS email, end_date FROM agents)
SELECT a.login, d.date, coalesce(d.codes, []) AS shift_codes, d.shift_hours
FROM d JOIN a USING (email) WHERE a.end_date IS NULL OR d.date <= a.end_date
"""


def shift_hours_with_carry_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return shift_hours_with_carry_days(
        read_table(spark, data_dir, "agent_shifts"), read_table(spark, data_dir, "agents")
    )


def roster_conflicts(agent_shifts: DataFrame) -> DataFrame:
    """Data check: agent-days whose roster holds two or more distinct codes (NULL counts)."""
    roster = agent_shifts.select(
        F.lower("agent_email").alias("agent_email"), "date", normalised_code("shift_type").alias("code")
    )
    per_day = roster.groupBy("agent_email", "date").agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.max(F.col("code").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("rows"),
    )
    distinct_codes = F.size("codes") + F.col("has_null").cast("int")
    return per_day.filter(distinct_codes >= 2)


ROSTER_CONFLICTS_SQL = """
WITH r AS (SELECT lower(agent_email) AS agent_email, date, nullif(upper(trim(shift_type)), '') AS c FROM agent_shifts)
SELECT agent_email, date, coalesce(list_sort(list(DISTINCT c) FILTER (WHERE c IS NOT NULL)), []) AS codes,
       bool_or(c IS NULL) AS has_null, CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY 1, 2
HAVING count(DISTINCT c) + max(CASE WHEN c IS NULL THEN 1 ELSE 0 END) >= 2
"""


def roster_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return roster_conflicts(read_table(spark, data_dir, "agent_shifts"))


def unknown_shift_codes(agent_shifts: DataFrame, shift_hours: Mapping[str, Decimal] = rules.SHIFT_HOURS) -> DataFrame:
    """Data check: stored roster codes the shift rules do not know (upper-cased, not trimmed)."""
    known = sorted(shift_hours)
    unknown = agent_shifts.filter(~F.coalesce(F.upper("shift_type").isin(*known), F.lit(False)))
    return unknown.groupBy("shift_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.lower("agent_email")).alias("agents")
    )


UNKNOWN_SHIFT_CODES_SQL = """
SELECT shift_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT lower(agent_email)) AS BIGINT) AS agents
FROM agent_shifts
WHERE upper(shift_type) IS NULL OR upper(shift_type) NOT IN (
  '1','2','3','3C','CS1','CS2','CS3','FC1','FC1.5','FC2','FC2.5','FC3','FCW1','FCW3','IN','M','NS','PL1','PL2',
  'TS1','TS2','W1','W1C','W2','WM','A1','A2','N','WN','FCN','FCWN')
GROUP BY 1
"""


def unknown_shift_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return unknown_shift_codes(read_table(spark, data_dir, "agent_shifts"))


# --------------------------------------------------------------------------- calendar


def _accepted(calendar_events: DataFrame) -> DataFrame:
    return calendar_events.filter(
        (F.col("user_confirmation") == "accepted") & (F.col("event_status") == "confirmed")
    )


def meeting_code_classification(calendar_events: DataFrame, meeting_rules=None) -> DataFrame:
    """Calendar entries labelled with the first meeting rule their title matches."""
    labelled = classify_by_rules(
        calendar_events.select("email", "summary", "start_at", "end_at"),
        F.col("summary"),
        meeting_rules or rules.meeting_rules(),
        "meeting_code",
    )
    return labelled


_TITLE_CODE = "CASE {} END".format(
    " ".join(
        "WHEN {} THEN '{}'".format(" OR ".join(f"summary ILIKE '{pattern}'" for pattern in patterns), code)
        for code, patterns in rules.meeting_rules()
    )
)

MEETING_CODE_CLASSIFICATION_SQL = f"""
SELECT email, summary, start_at, end_at,
  {_TITLE_CODE} AS meeting_code
FROM calendar_events
WHERE meeting_code IS NOT NULL
"""


def meeting_code_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return meeting_code_classification(read_table(spark, data_dir, "calendar_events"))


def calendar_minutes_per_day(calendar_events: DataFrame) -> DataFrame:
    """Each calendar entry cut at every midnight, with each piece's exact minutes."""
    pieces = split_at_midnight(calendar_events, "start_at", "end_at")
    return pieces.select(
        "email",
        "summary",
        "start_at",
        "date_",
        "piece_start",
        "piece_end",
        minutes_between("piece_start", "piece_end").alias("minutes"),
        "was_split",
    )


CALENDAR_MINUTES_PER_DAY_SQL = """
WITH p AS (SELECT e.*, CAST(d.d AS DATE) AS date_,
         greatest(e.start_at, CAST(d.d AS TIMESTAMP)) AS piece_start,
         least(e.end_at, CAST(d.d AS TIMESTAMP) + INTERVAL 1 DAY) AS piece_end,
         e.end_at > CAST(CAST(e.start_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS was_split
  FROM calendar_events e, generate_series(CAST(CAST(e.start_at AS DATE) AS TIMESTAMP), CAST(CAST(e.end_at AS DATE) AS TIMESTAMP),
                                INTERVAL 1 DAY) d(d)
  WHERE e.end_at > e.start_at)
SELECT email, summary, start_at, date_, piece_start, piece_end,
       (epoch_us(piece_end) - epoch_us(piece_start)) / 60000000.0 AS minutes, was_split
FROM p WHERE piece_end > piece_start
"""


def calendar_minutes_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return calendar_minutes_per_day(read_table(spark, data_dir, "calendar_events"))


def agent_busy_minutes_per_day(calendar_events: DataFrame) -> DataFrame:
    """Minutes per person and day covered by accepted, confirmed entries, overlaps once."""
    pieces = split_at_midnight(_accepted(calendar_events), "start_at", "end_at")
    busy = union_minutes(pieces, ["email", "date_"], "piece_start", "piece_end")
    counts = pieces.groupBy("email", "date_").agg(F.count(F.lit(1)).alias("meetings_count"))
    return busy.join(counts, ["email", "date_"]).select("email", "date_", "busy_minutes", "meetings_count")


AGENT_BUSY_MINUTES_PER_DAY_SQL = """
WITH acc AS (SELECT * FROM calendar_events WHERE user_confirmation = 'accepted' AND event_status = 'confirmed'),
p AS (SELECT * FROM (SELECT e.*, CAST(d.d AS DATE) AS date_,
         greatest(e.start_at, CAST(d.d AS TIMESTAMP)) AS piece_start,
         least(e.end_at, CAST(d.d AS TIMESTAMP) + INTERVAL 1 DAY) AS piece_end,
         e.end_at > CAST(CAST(e.start_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS was_split
  FROM acc e, generate_series(CAST(CAST(e.start_at AS DATE) AS TIMESTAMP), CAST(CAST(e.end_at AS DATE) AS TIMESTAMP),
                                INTERVAL 1 DAY) d(d)
  WHERE e.end_at > e.start_at) WHERE piece_end > piece_start),
q AS (SELECT *, max(piece_end) OVER (PARTITION BY email, date_ ORDER BY piece_start, piece_end
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM p),
isl AS (SELECT *, sum(CASE WHEN prev_max IS NULL OR piece_start > prev_max THEN 1 ELSE 0 END)
                  OVER (PARTITION BY email, date_ ORDER BY piece_start, piece_end ROWS UNBOUNDED PRECEDING) AS island
        FROM q),
g AS (SELECT email, date_, island, min(piece_start) AS s, max(piece_end) AS e, count(*) AS n FROM isl GROUP BY 1, 2, 3)
SELECT email, date_, sum(epoch_us(e) - epoch_us(s)) / 60000000.0 AS busy_minutes, CAST(sum(n) AS BIGINT) AS meetings_count
FROM g GROUP BY 1, 2
"""


def agent_busy_minutes_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return agent_busy_minutes_per_day(read_table(spark, data_dir, "calendar_events"))


def _entry_before(a: str, b: str) -> Column:
    """Strict order of entries: start, then end, then summary with NULL first."""
    s_a, s_b = F.col(f"{a}.start_at"), F.col(f"{b}.start_at")
    e_a, e_b = F.col(f"{a}.end_at"), F.col(f"{b}.end_at")
    m_a, m_b = F.col(f"{a}.summary"), F.col(f"{b}.summary")
    summary_before = (m_a.isNull() & m_b.isNotNull()) | (m_a < m_b)
    return (s_a < s_b) | ((s_a == s_b) & ((e_a < e_b) | ((e_a == e_b) & summary_before)))


def calendar_double_bookings(calendar_events: DataFrame) -> DataFrame:
    """Pairs of accepted, confirmed entries of one person that overlap in time.

    In a pair the first entry starts no later than the second, so the two
    overlap exactly when the second starts before the first ends.  The first
    entry is therefore expanded into the clock hours it covers and the second
    is keyed by the one hour in which it starts; the equi-join on person and
    hour finds every pair exactly once.  Only one side is expanded, and a
    person's entries are compared only with those touching the same hour, so
    a crowded calendar becomes many small per-hour joins instead of one
    all-pairs comparison of the person or of a whole day.
    """
    entries = (
        _accepted(calendar_events)
        .filter(F.col("end_at") > F.col("start_at"))
        .distinct()
        .select("email", "summary", "start_at", "end_at")
    )
    first_hour = F.date_trunc("hour", F.col("start_at"))
    last_hour = F.date_trunc("hour", F.col("end_at") - F.expr("INTERVAL 1 MICROSECOND"))
    covering = entries.withColumn(
        "hour", F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR")))
    ).alias("a")
    starting = entries.withColumn("hour", first_hour).alias("b")
    cond = (
        (F.col("a.email") == F.col("b.email"))
        & (F.col("a.hour") == F.col("b.hour"))
        & (F.col("b.start_at") < F.col("a.end_at"))
        & _entry_before("a", "b")
    )
    pairs = covering.join(starting, cond)
    overlap_start = F.greatest(F.col("a.start_at"), F.col("b.start_at"))
    overlap_end = F.least(F.col("a.end_at"), F.col("b.end_at"))
    return pairs.select(
        F.col("a.email").alias("email"),
        F.col("a.summary").alias("first_summary"),
        F.col("a.start_at").alias("first_start"),
        F.col("b.summary").alias("second_summary"),
        F.col("b.start_at").alias("second_start"),
        minutes_between(overlap_start, overlap_end).alias("overlap_minutes"),
    )


CALENDAR_DOUBLE_BOOKINGS_SQL = """
WITH e AS (
  SELECT DISTINCT email, summary, start_at, end_at FROM calendar_events
  WHERE user_confirmation = 'accepted' AND event_status = 'confirmed' AND end_at > start_at)
SELECT a.email, a.summary AS first_summary, a.start_at AS first_start,
       b.summary AS second_summary, b.start_at AS second_start,
       epoch_us(least(a.end_at, b.end_at)) / 60000000.0 - epoch_us(greatest(a.start_at, b.start_at)) / 60000000.0
         AS overlap_minutes
FROM e a JOIN e b ON a.email = b.email AND a.start_at < b.end_at AND b.start_at < a.end_at
 AND (a.start_at < b.start_at OR (a.start_at = b.start_at AND (a.end_at < b.end_at OR (a.end_at = b.end_at AND
      ((a.summary IS NULL AND b.summary IS NOT NULL) OR a.summary < b.summary)))))
"""


def calendar_double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return calendar_double_bookings(read_table(spark, data_dir, "calendar_events"))


def _agent_meetings(calendar_events: DataFrame, agents: DataFrame, meeting_rules=None) -> DataFrame:
    """Accepted, confirmed, classified entries of agents, ending by their last day."""
    labelled = classify_by_rules(
        _accepted(calendar_events), F.col("summary"), meeting_rules or rules.meeting_rules(), "meeting_code"
    )
    team = distinct_agents(agents).filter(F.col("end_date").isNotNull()).select("login", "email", "end_date")
    return labelled.join(team, "email").filter(F.to_date("end_at") <= F.col("end_date"))


def agent_meeting_hours_by_day(calendar_events: DataFrame, agents: DataFrame, meeting_rules=None) -> DataFrame:
    """Meeting hours per agent, day and code; cut at every midnight, overlaps credited once.

    Within an agent's day, pieces are ordered by start, end descending and
    code; each is credited only with time no earlier piece covers, so
    overlapping and repeated meetings count once, for the first piece.
    """
    meetings = _agent_meetings(calendar_events, agents, meeting_rules)
    pieces = split_at_midnight(meetings, "start_at", "end_at")
    credited = remove_overlap(
        spread(pieces, "login", "date_"), ["login", "date_"], "piece_start", "piece_end", [F.col("meeting_code").asc()]
    )
    out = credited.groupBy("date_", "login", "meeting_code").agg(
        F.sum("credited_minutes").alias("__minutes")
    )
    return out.filter(F.col("__minutes") > 0).select(
        "date_", "login", "meeting_code", (F.col("__minutes") / F.lit(60.0)).alias("meetings_hours")
    )


AGENT_MEETING_HOURS_BY_DAY_SQL = f"""
WITH a AS (SELECT DISTINCT login, email, end_date FROM agents WHERE end_date IS NOT NULL),
m AS (SELECT c.*, a.login, {_TITLE_CODE} AS meeting_code
      FROM calendar_events c JOIN a ON c.email = a.email AND CAST(c.end_at AS DATE) <= a.end_date
      WHERE c.user_confirmation = 'accepted' AND c.event_status = 'confirmed'),
p AS (SELECT * FROM (SELECT e.*, CAST(d.d AS DATE) AS date_,
         greatest(e.start_at, CAST(d.d AS TIMESTAMP)) AS piece_start,
         least(e.end_at, CAST(d.d AS TIMESTAMP) + INTERVAL 1 DAY) AS piece_end,
         e.end_at > CAST(CAST(e.start_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS was_split
  FROM (SELECT * FROM m WHERE meeting_code IS NOT NULL) e, generate_series(CAST(CAST(e.start_at AS DATE) AS TIMESTAMP), CAST(CAST(e.end_at AS DATE) AS TIMESTAMP),
                                INTERVAL 1 DAY) d(d)
  WHERE e.end_at > e.start_at) WHERE piece_end > piece_start),
q AS (SELECT *, max(piece_end) OVER (PARTITION BY login, date_ ORDER BY piece_start, piece_end DESC, meeting_code
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM p),
c AS (SELECT date_, login, meeting_code,
             greatest(0, (epoch_us(piece_end) - epoch_us(CASE WHEN prev_max IS NULL THEN piece_start
                                                             ELSE greatest(piece_start, prev_max) END)) / 60000000.0) AS mins
      FROM q)
SELECT date_, login, meeting_code, sum(mins) / 60.0 AS meetings_hours FROM c GROUP BY 1, 2, 3 HAVING sum(mins) > 0
"""


def agent_meeting_hours_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return agent_meeting_hours_by_day(
        read_table(spark, data_dir, "calendar_events"), read_table(spark, data_dir, "agents")
    )


def agent_meeting_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting hours per agent, day and code, the deductions of the productivity report."""
    return agent_meeting_hours_by_day_job(spark, data_dir)


# --------------------------------------------------------------------------- credits


def task_credits(
    support_tasks: DataFrame,
    task_logs: DataFrame,
    gusers: DataFrame,
    domains: Sequence[str] = rules.DEFAULT_DOMAINS,
) -> DataFrame:
    """One credit per resolved task, qualifying access-review action, or awaiting log.

    (a) Tasks other than ``uar`` in state RESOLVED or REJECTED credit their
    resolver.  (b) ``uar`` task logs with action create, resolve or reject,
    or assign with info starting ``bo-compliance``, credit their author.
    (c) Non-system logs whose info mentions ``awaiting`` credit their author
    with the task's type, unless (a) already credits that login for the task.
    """
    resolved = (
        support_tasks.filter((F.col("type") != "uar") & F.col("state").isin("RESOLVED", "REJECTED"))
        .join(gusers.select(F.col("id").alias("resolver_id"), "email"), "resolver_id")
        .select(
            strip_domains("email", domains).alias("login"),
            day_of("resolved_at").alias("date_"),
            F.col("id").alias("task_id"),
            "type",
        )
    )
    # What the texts say is settled before the join: neither they nor logs that earn nothing are shuffled.
    access = F.col("action").isin("create", "resolve", "reject") | (
        (F.col("action") == "assign") & F.col("extra_info").ilike("bo-compliance%")
    )
    waits = (F.col("author_email") != "system") & F.col("extra_info").ilike("%awaiting%")
    claims = task_logs.select("task_id", "author_email", "created", access.alias("access"), waits.alias("waits")).filter("access OR waits")
    logs = spread(claims, "task_id").join(spread(support_tasks.select(F.col("id").alias("task_id"), "type"), "task_id"), "task_id")
    review, awaiting = (F.col("type") == "uar") & F.col("access"), F.col("waits")
    # One pass over the logs: each log yields zero, one or two candidate credits.
    candidates = logs.select(
        strip_domains("author_email", domains).alias("login"),
        day_of("created").alias("date_"),
        "task_id",
        F.explode(
            F.array(
                F.when(review, F.struct(F.lit("uar").alias("type"), F.lit(False).alias("awaiting"))),
                F.when(awaiting, F.struct(F.col("type").alias("type"), F.lit(True).alias("awaiting"))),
            )
        ).alias("c"),
    ).filter(F.col("c").isNotNull())
    logged = candidates.select("login", "date_", "task_id", F.col("c.type").alias("type"), F.col("c.awaiting").alias("__awaiting"))
    credits = credit_events(
        resolved.withColumn("__awaiting", F.lit(False)), logged, ["login", "task_id"], F.col("__awaiting")
    )
    return credits.select("login", "date_", "task_id", "type", F.lit(1).alias("productivity"))


TASK_CREDITS_SQL = """
WITH r AS (
  SELECT replace(replace(g.email, '@corp.test', ''), '@desk.test', '') AS login,
         CAST(t.resolved_at AS DATE) AS date_, t.id AS task_id, t.type
  FROM support_tasks t JOIN gusers g ON t.resolver_id = g.id
  WHERE t.type <> 'uar' AND t.state IN ('RESOLVED', 'REJECTED')),
l AS (
  SELECT replace(replace(l.author_email, '@corp.test', ''), '@desk.test', '') AS login,
         CAST(l.created AS DATE) AS date_, l.task_id, t.type, l.author_email, l.action, l.extra_info
  FROM task_logs l JOIN support_tasks t ON l.task_id = t.id)
SELECT login, date_, task_id, type, 1 AS productivity FROM r
UNION ALL
SELECT login, date_, task_id, 'uar', 1 FROM l
WHERE type = 'uar' AND (action IN ('create', 'resolve', 'reject')
                        OR (action = 'assign' AND extra_info ILIKE 'bo-compliance%'))
UNION ALL
SELECT login, date_, task_id, type, 1 FROM l
WHERE author_email <> 'system' AND extra_info ILIKE '%awaiting%'
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.login = l.login AND r.task_id = l.task_id)
"""


def task_credits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return task_credits(
        read_table(spark, data_dir, "support_tasks"),
        read_table(spark, data_dir, "task_logs"),
        read_table(spark, data_dir, "gusers"),
    )


def is_agent_reply(author_id: Column, body: Column, msg_type: Column) -> Column:
    """An agent's reply: author id starting with 5, a body, and not a note type."""
    return (
        starts_with(author_id, rules.AGENT_PREFIX)
        & body.isNotNull()
        & ~msg_type.isin(*rules.NON_REPLY_TYPES)
    )


def ticket_weight(source: Column, has_customer: Column) -> Column:
    """Weight of a ticket: 1 unless automated without any customer message, then 0.1.

    A NULL source weighs 0.1.
    """
    return (
        F.when(source.isNotNull() & (source != "automated"), F.lit(1.0))
        .when((source == "automated") & F.coalesce(has_customer, F.lit(False)), F.lit(1.0))
        .otherwise(F.lit(0.1))
    )


def ticket_weights(tickets: DataFrame, ticket_messages: DataFrame) -> DataFrame:
    """Weight of each ticket in ``tickets`` (see :func:`ticket_weight`)."""
    customers = ticket_messages.groupBy("ticket_id").agg(
        F.max(starts_with(F.col("author_id"), rules.CUSTOMER_PREFIX)).alias("__customer")
    )
    joined = tickets.join(customers, "ticket_id", "left")
    return joined.select("ticket_id", ticket_weight(F.col("source_delivered_as"), F.col("__customer")).alias("weight"))


def ticket_credits(
    tickets: DataFrame,
    ticket_messages: DataFrame,
    admins: DataFrame,
    suffix_length: int = rules.ADMIN_EMAIL_SUFFIX,
) -> DataFrame:
    """Each ticket's weight shared among agents by their share of its agent messages, per day.

    Shares are counted over all agent message rows of the ticket (repeats
    included, unknown authors too); only authors that are known admins get
    a row.  Messages of unknown tickets get a NULL weight.

    One pass counts agent messages per ticket, day and author and notes
    customer authors; windows over those small groups give
    whether a customer wrote and each ticket's total, so the messages are
    read once.
    """
    reply = is_agent_reply(F.col("author_id"), F.col("message_body"), F.col("type"))
    # Only replies keep their author in the grouping key; every other message of a
    # ticket-day folds into one group that just records whether a customer wrote.
    messages = ticket_messages.select(
        "ticket_id",
        day_of("message_created_at").alias("date_"),
        F.when(reply, F.col("author_id")).alias("author_id"),
        F.when(reply, F.lit(1)).alias("__reply"),
        starts_with(F.col("author_id"), rules.CUSTOMER_PREFIX).alias("__by_customer"),
    )
    # A day of a ticket has few messages, so counting them before they are dealt would only fill a task's memory.
    groups = spread(messages, "ticket_id", "date_", "author_id").groupBy("ticket_id", "date_", "author_id").agg(
        F.count("__reply").alias("__n"), F.max("__by_customer").alias("__wrote")
    )
    per_ticket = Window.partitionBy("ticket_id")
    # All that follows on a ticket stays in its partition and is held there by several sorts and hash tables.
    groups = spread(groups, "ticket_id").select(
        "ticket_id",
        "date_",
        "author_id",
        "__n",
        F.max("__wrote").over(per_ticket).alias("__customer"),
    ).filter(F.col("__n") > 0)
    known = tickets.select("ticket_id", "source_delivered_as", F.lit(True).alias("__known"))
    weighted = groups.join(known, "ticket_id", "left").withColumn(
        "__weight",
        F.when(F.col("__known"), ticket_weight(F.col("source_delivered_as"), F.col("__customer"))),
    )
    team = admins.select(F.col("admin_id").alias("__admin"), drop_suffix("email", suffix_length).alias("login"))
    shares = allocate_proportionally(weighted, ["ticket_id"], ["date_", "author_id"], "__weight", amount=F.col("__n"))
    credited = shares.join(team, whole_number("author_id") == F.col("__admin"))
    return credited.select("date_", "ticket_id", "author_id", "login", F.col("share").cast("double").alias("productivity"))


TICKET_CREDITS_SQL = """
WITH agent AS (
  SELECT ticket_id, CAST(message_created_at AS DATE) AS date_, author_id FROM ticket_messages
  WHERE author_id LIKE '5%' AND message_body IS NOT NULL AND type NOT IN ('note', 'note_and_reopen')),
cust AS (SELECT DISTINCT ticket_id FROM ticket_messages WHERE author_id LIKE '6%'),
w AS (
  SELECT t.ticket_id,
         CASE WHEN t.source_delivered_as IS NOT NULL AND t.source_delivered_as <> 'automated' THEN 1.0
              WHEN t.source_delivered_as = 'automated' AND c.ticket_id IS NOT NULL THEN 1.0 ELSE 0.1 END AS weight
  FROM tickets t LEFT JOIN cust c USING (ticket_id)),
g AS (SELECT ticket_id, date_, author_id, count(*) AS n FROM agent GROUP BY ALL),
tot AS (SELECT ticket_id, count(*) AS total FROM agent GROUP BY 1)
SELECT g.date_, g.ticket_id, g.author_id, left(a.email, length(a.email) - 10) AS login,
       CAST(g.n AS DOUBLE) / tot.total * w.weight AS productivity
FROM g JOIN tot USING (ticket_id) LEFT JOIN w USING (ticket_id)
JOIN admins a ON TRY_CAST(g.author_id AS BIGINT) = a.admin_id
"""


def ticket_credits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_credits(
        read_table(spark, data_dir, "tickets"),
        read_table(spark, data_dir, "ticket_messages"),
        read_table(spark, data_dir, "admins"),
    )


def task_weights(spark: SparkSession, weights: Mapping[str, int] = rules.TASK_WEIGHTS) -> DataFrame:
    """The score of one credit of each task type, as a small lookup table."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in weights.items()], "task_type string, score int"
    )


def daily_productivity(
    task_credit_rows: DataFrame,
    ticket_credit_rows: DataFrame,
    weights: DataFrame,
    agents: DataFrame,
) -> DataFrame:
    """Weighted score per known agent and day from task credits and ticket credits.

    Ticket credits count as type ``chat``.  Credits are summed per login, day
    and type before weighting; types without a weight add nothing.
    """
    tasks = task_credit_rows.select("login", "date_", "type", F.col("productivity").cast("double"))
    chats = ticket_credit_rows.select("login", "date_", F.lit("chat").alias("type"), "productivity")
    credits = tasks.unionByName(chats).join(
        distinct_agents(agents).select("login").distinct(), "login", "left_semi"
    )
    return weighted_score(
        spread(credits, "login", "date_"), weights, ["login", "date_"], "type", F.col("productivity"), "prod_score_day"
    ).select("login", "date_", F.col("prod_score_day").cast("double"))


def _daily_productivity_from(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = task_credits(
        read_table(spark, data_dir, "support_tasks"),
        read_table(spark, data_dir, "task_logs"),
        read_table(spark, data_dir, "gusers"),
    )
    tickets = ticket_credits(
        read_table(spark, data_dir, "tickets"),
        read_table(spark, data_dir, "ticket_messages"),
        read_table(spark, data_dir, "admins"),
    )
    return daily_productivity(tasks, tickets, task_weights(spark), read_table(spark, data_dir, "agents"))


def read_daily_scores(spark: SparkSession, target: str) -> DataFrame:
    """The saved daily scores at ``target``."""
    saved = spark.read.schema("login string, prod_score_day double, date_ date").parquet(target)
    return saved.filter(F.col("login").isNotNull()).select("login", "date_", "prod_score_day")


def save_daily_productivity(
    scores: DataFrame, target: str, start_date: date | str | None = None, end_date: date | str | None = None
) -> None:
    """Write daily scores partitioned by date; a rerun replaces only the dates it covers.

    With a range, only scores dated within it are written, so the other
    dates of the table stay as they are.  A date that has lost all its scores
    is replaced by one row without a login; readers leave such rows out.
    """
    spark = scores.sparkSession
    held = read_daily_scores(spark, target).select("date_").distinct() if path_exists(spark, target) else None
    if start_date is not None:
        scores = scores.filter(F.col("date_") >= F.lit(start_date).cast("date"))
        held = held.filter(F.col("date_") >= F.lit(start_date).cast("date")) if held is not None else None
    if end_date is not None:
        scores = scores.filter(F.col("date_") <= F.lit(end_date).cast("date"))
        held = held.filter(F.col("date_") <= F.lit(end_date).cast("date")) if held is not None else None
    if held is not None:
        checkpoint_dir(spark)
        scores = scores.checkpoint()
        emptied = rows_not_in(held, scores, ["date_"]).checkpoint()
        scores = scores.unionByName(emptied, allowMissingColumns=True)
    write_partitions(scores.repartition("date_"), target, ["date_"])


DAILY_PRODUCTIVITY_SQL = f"""
WITH tc AS ({TASK_CREDITS_SQL}),
kc AS ({TICKET_CREDITS_SQL}),
c AS (SELECT login, date_, type, CAST(productivity AS DOUBLE) AS p FROM tc
      UNION ALL SELECT login, date_, 'chat', productivity FROM kc),
w AS (SELECT * FROM (VALUES ('task_1', 12), ('task_2', 5), ('task_3', 20), ('task_4', 20), ('task_5', 20)) t(task_type, score)),
s AS (SELECT login, date_, type, sum(p) * max(w.score) AS v FROM c LEFT JOIN w ON c.type = w.task_type GROUP BY 1, 2, 3)
SELECT login, date_, CAST(sum(v) AS DOUBLE) AS prod_score_day FROM s
WHERE login IN (SELECT login FROM agents) GROUP BY 1, 2
"""


def daily_productivity_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
) -> DataFrame:
    """Daily scores saved by date; with a range only the dates in it are written."""
    prepare(spark)
    target = target or f"{fresh_run_dir(spark, 'daily_productivity')}/scores"
    save_daily_productivity(_daily_productivity_from(spark, data_dir), target, start_date, end_date)
    return read_daily_scores(spark, target)


def productivity_report(
    shift_hours: DataFrame,
    meeting_hours: DataFrame,
    daily_scores: DataFrame,
    agents: DataFrame,
    period: str,
    start_date: date | str,
    end_date: date | str,
    meeting_cap: Decimal = rules.MEETING_CAP_HOURS,
) -> DataFrame:
    """Per agent and period: score, hours worked net of meetings, score per hour.

    Hours, meetings and scores meet as one row per agent and day.  A day whose
    roster was edited counts once, with the most hours any of its rows gives.
    Meetings reduce the day's hours by at most ``meeting_cap``, never below
    0.  Scores count on days without a roster row too.  Every agent with hours
    or a score in the range gets every period of it, NULL where empty.
    """
    lo, hi = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    nothing = F.lit(None).cast("double")

    def measure(rows: DataFrame, day: str, **measures: Column) -> DataFrame:
        values = [measures.get(m, nothing).cast("double").alias(m) for m in ("shift", "meetings", "score")]
        return rows.filter(F.col(day).between(lo, hi)).select(F.col(day).alias("date_"), "login", *values)

    stacked = (
        measure(shift_hours, "date", shift=F.col("shift_hours"))
        .unionByName(measure(meeting_hours, "date_", meetings=F.col("meetings_hours")))
        .unionByName(measure(daily_scores, "date_", score=F.col("prod_score_day")))
    )
    days = spread(stacked, "login", "date_").groupBy("login", "date_").agg(*(f(c).alias(c) for f, c in ((F.max, "shift"), (F.sum, "meetings"), (F.sum, "score"))))
    worked = F.greatest(deduct_capped(F.coalesce("shift", F.lit(0.0)), F.col("meetings"), float(meeting_cap)), F.lit(0.0))
    active = (
        days.join(distinct_agents(agents).select("login").distinct(), "login", "left_semi")
        .select("login", "date_", worked.alias("hours"), F.coalesce("score", F.lit(0.0)).alias("score"))
        .filter("hours > 0 OR score > 0")
    )
    rolled = active.groupBy("login", period_start("date_", period).alias("date_")).agg(F.sum("score").alias("score"), F.sum("hours").alias("hours"))
    # One row per agent holds its few periods, so the grid needs no second pass over the inputs.
    by_agent = rolled.groupBy("login").agg(F.map_from_entries(F.collect_list(F.struct("date_", F.struct("score", "hours")))).alias("periods"))
    cell = F.try_element_at("periods", F.col("date_"))
    hourly = F.col("productivity_score") / F.nullif(F.col("hours_worked"), F.lit(0.0))
    return (
        period_spine(by_agent, lo, hi, period, "date_")
        .select("date_", "login", cell["score"].alias("productivity_score"), cell["hours"].alias("hours_worked"))
        .select("date_", "login", (hourly / F.lit(60.0)).alias("target_perc"), "productivity_score", "hours_worked", hourly.alias("productivity_hourly"))
        .orderBy("login", "date_")
    )


def data_date_range(agent_shifts: DataFrame) -> tuple[date, date]:
    """First and last roster dates, the default range of the period report."""
    row = agent_shifts.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def productivity_report_job(
    spark: SparkSession,
    data_dir: str,
    period: str = "week",
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    *,
    checkpoint_scores: bool = True,
) -> DataFrame:
    """The period report from the raw tables (weekly over the roster's span by default).

    The daily scores, the longest branch of the plan (task and ticket
    credits), are checkpointed to the session's reliable checkpoint folder
    first, so a lost executor late in the report recomputes from there
    rather than from the raw logs.
    """
    prepare(spark)
    shifts = read_table(spark, data_dir, "agent_shifts")
    agents = read_table(spark, data_dir, "agents")
    calendar = read_table(spark, data_dir, "calendar_events")
    if start_date is None or end_date is None:
        lo, hi = data_date_range(shifts)
        start_date, end_date = start_date or lo, end_date or hi
    scores = _daily_productivity_from(spark, data_dir)
    if checkpoint_scores:
        checkpoint_dir(spark)
        scores = scores.checkpoint(eager=True)
    return productivity_report(
        agent_shift_hours(shifts, agents),
        agent_meeting_hours_by_day(calendar, agents),
        scores,
        agents,
        period,
        start_date,
        end_date,
    )


def agent_daily_workload(
    shift_rows: DataFrame,
    meeting_rows: DataFrame,
    ticket_messages: DataFrame,
    admins: DataFrame,
    task_credit_rows: DataFrame,
    agents: DataFrame,
    suffix_length: int = rules.ADMIN_EMAIL_SUFFIX,
) -> DataFrame:
    """Per agent and day: rostered hours, meeting hours, messages sent and task credits.

    The four measures are stacked as one narrow union and summed in a single
    aggregation; a measure without rows for a day is 0.
    """
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("bigint")
    shifts = shift_rows.select(
        "login", F.col("date").alias("date_"), F.col("shift_hours").cast("double").alias("shift_hours"),
        zero_d.alias("meetings_hours"), zero_l.alias("messages"), zero_l.alias("credits"),
    )
    meetings = meeting_rows.select(
        "login", "date_", zero_d.alias("shift_hours"), F.col("meetings_hours").cast("double"),
        zero_l.alias("messages"), zero_l.alias("credits"),
    )
    replies = (
        ticket_messages.filter(is_agent_reply(F.col("author_id"), F.col("message_body"), F.col("type")))
        .join(
            admins.select(F.col("admin_id").alias("__admin"), drop_suffix("email", suffix_length).alias("login")),
            whole_number("author_id") == F.col("__admin"),
        )
        .groupBy("login", day_of("message_created_at").alias("date_"))
        .agg(F.count_distinct("message_id").alias("messages"))
    )
    messages = replies.select(
        "login", "date_", zero_d.alias("shift_hours"), zero_d.alias("meetings_hours"), "messages", zero_l.alias("credits")
    )
    credits = task_credit_rows.select(
        "login", "date_", zero_d.alias("shift_hours"), zero_d.alias("meetings_hours"), zero_l.alias("messages"),
        F.col("productivity").cast("bigint").alias("credits"),
    )
    stacked = shifts.unionByName(meetings).unionByName(messages).unionByName(credits)
    team = distinct_agents(agents).select("login").distinct()
    return (
        stacked.join(team, "login", "left_semi")
        .groupBy("login", "date_")
        .agg(
            F.sum("shift_hours").alias("shift_hours"),
            F.sum("meetings_hours").alias("meetings_hours"),
            F.sum("messages").cast("bigint").alias("messages"),
            F.sum("credits").cast("bigint").alias("credits"),
        )
    )


AGENT_DAILY_WORKLOAD_SQL = f"""
WITH sh AS ({AGENT_SHIFT_HOURS_SQL}),
mh AS ({AGENT_MEETING_HOURS_BY_DAY_SQL}),
tc AS ({TASK_CREDITS_SQL}),
msg AS (SELECT left(a.email, length(a.email) - 10) AS login, CAST(m.message_created_at AS DATE) AS date_,
               count(DISTINCT m.message_id) AS n
        FROM ticket_messages m JOIN admins a ON TRY_CAST(m.author_id AS BIGINT) = a.admin_id
        WHERE m.author_id LIKE '5%' AND m.message_body IS NOT NULL AND m.type NOT IN ('note', 'note_and_reopen')
        GROUP BY 1, 2),
u AS (SELECT login, date AS date_, CAST(shift_hours AS DOUBLE) AS s, 0.0 AS m, 0 AS n, 0 AS c FROM sh
      UNION ALL SELECT login, date_, 0.0, meetings_hours, 0, 0 FROM mh
      UNION ALL SELECT login, date_, 0.0, 0.0, n, 0 FROM msg
      UNION ALL SELECT login, date_, 0.0, 0.0, 0, productivity FROM tc)
SELECT login, date_, CAST(sum(s) AS DOUBLE) AS shift_hours, CAST(sum(m) AS DOUBLE) AS meetings_hours,
       CAST(sum(n) AS BIGINT) AS messages, CAST(sum(c) AS BIGINT) AS credits
FROM u WHERE login IN (SELECT login FROM agents) GROUP BY 1, 2
"""


def agent_daily_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    agents = read_table(spark, data_dir, "agents")
    return agent_daily_workload(
        agent_shift_hours(read_table(spark, data_dir, "agent_shifts"), agents),
        agent_meeting_hours_by_day(read_table(spark, data_dir, "calendar_events"), agents),
        read_table(spark, data_dir, "ticket_messages"),
        read_table(spark, data_dir, "admins"),
        task_credits(
            read_table(spark, data_dir, "support_tasks"),
            read_table(spark, data_dir, "task_logs"),
            read_table(spark, data_dir, "gusers"),
        ),
        agents,
    )


# --------------------------------------------------------------------------- checks


def activity_after_leaving(
    agents: DataFrame, agent_shifts: DataFrame, task_logs: DataFrame, calendar_events: DataFrame
) -> DataFrame:
    """Data check: roster rows, task logs and meetings of leavers dated after their last day.

    Each source is counted per lower-cased email and day first, so only the
    small daily counts meet the directory.
    """
    events = (
        agent_shifts.select(F.lower("agent_email").alias("email"), F.lit("shift").alias("source"), F.col("date").alias("date_"))
        .unionByName(
            task_logs.select(F.lower("author_email").alias("email"), F.lit("task_log").alias("source"), day_of("created").alias("date_"))
        )
        .unionByName(
            calendar_events.select(F.lower("email").alias("email"), F.lit("meeting").alias("source"), day_of("start_at").alias("date_"))
        )
    )
    counts = events.groupBy("email", "source", "date_").agg(F.count(F.lit(1)).alias("rows"))
    leavers = distinct_agents(agents).filter(F.col("end_date").isNotNull()).select(
        "login", F.lower("email").alias("email"), "end_date"
    )
    return (
        counts.join(leavers, "email")
        .filter(F.col("date_") > F.col("end_date"))
        .groupBy("login", "source", "date_")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


ACTIVITY_AFTER_LEAVING_SQL = """
WITH a AS (SELECT DISTINCT login, lower(email) AS email, end_date FROM agents WHERE end_date IS NOT NULL),
e AS (
  SELECT lower(agent_email) AS email, 'shift' AS source, date AS date_ FROM agent_shifts
  UNION ALL SELECT lower(author_email), 'task_log', CAST(created AS DATE) FROM task_logs
  UNION ALL SELECT lower(email), 'meeting', CAST(start_at AS DATE) FROM calendar_events)
SELECT a.login, e.source, e.date_, CAST(count(*) AS BIGINT) AS rows
FROM e JOIN a USING (email) WHERE e.date_ > a.end_date GROUP BY 1, 2, 3
"""


def activity_after_leaving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return activity_after_leaving(
        read_table(spark, data_dir, "agents"),
        read_table(spark, data_dir, "agent_shifts"),
        read_table(spark, data_dir, "task_logs"),
        read_table(spark, data_dir, "calendar_events"),
    )


def task_log_actions_daily(task_logs: DataFrame, domains: Sequence[str] = rules.DEFAULT_DOMAINS) -> DataFrame:
    """Task log actions per author login, day and lower-cased action."""
    return task_logs.groupBy(
        strip_domains(F.lower("author_email"), domains).alias("login"),
        day_of("created").alias("date_"),
        F.lower("action").alias("action"),
    ).agg(F.count(F.lit(1)).alias("logs"), F.count_distinct("task_id").alias("tasks"))


TASK_LOG_ACTIONS_DAILY_SQL = """
SELECT replace(replace(lower(author_email), '@corp.test', ''), '@desk.test', '') AS login,
       CAST(created AS DATE) AS date_, lower(action) AS action,
       CAST(count(*) AS BIGINT) AS logs, CAST(count(DISTINCT task_id) AS BIGINT) AS tasks
FROM task_logs GROUP BY 1, 2, 3
"""


def task_log_actions_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return task_log_actions_daily(read_table(spark, data_dir, "task_logs"))


def tasks_unknown_resolver(support_tasks: DataFrame, gusers: DataFrame) -> DataFrame:
    """Data check: closed tasks whose resolver is missing or not a known back-office user."""
    closed = support_tasks.filter(F.upper("state").isin("RESOLVED", "REJECTED"))
    known = gusers.select(F.col("id").alias("resolver_id"))
    unknown = closed.join(known, "resolver_id", "left_anti")
    issue = F.when(F.col("resolver_id").isNull(), F.lit("no_resolver")).otherwise(F.lit("unknown_resolver"))
    return unknown.select("id", "type", "state", "resolver_id", issue.alias("issue"))


TASKS_UNKNOWN_RESOLVER_SQL = """
SELECT id, type, state, resolver_id,
       CASE WHEN resolver_id IS NULL THEN 'no_resolver' ELSE 'unknown_resolver' END AS issue
FROM support_tasks
WHERE upper(state) IN ('RESOLVED', 'REJECTED')
  AND (resolver_id IS NULL OR resolver_id NOT IN (SELECT id FROM gusers))
"""


def tasks_unknown_resolver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tasks_unknown_resolver(read_table(spark, data_dir, "support_tasks"), read_table(spark, data_dir, "gusers"))


def agent_weekly_activity_grid(
    agents: DataFrame,
    admins: DataFrame,
    ticket_messages: DataFrame,
    task_logs: DataFrame,
    start_date: date | str,
    end_date: date | str,
) -> DataFrame:
    """Every agent by every Monday-based week touching the range, with activity counts.

    ``messages_sent`` counts distinct messages written under the admin
    account whose email equals the agent's; ``task_logs`` counts log rows
    (repeats kept) by the agent's email, ignoring case.  Both only count
    activity dated within the range and are NULL for a week without any.
    The grid is generated per agent with ``sequence`` (no cross join).
    """
    lo = F.lit(start_date).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz")
    team = distinct_agents(agents).select("login", "email").dropDuplicates(["login"])
    sent = (
        ticket_messages.filter((F.col("message_created_at") >= lo) & (F.col("message_created_at") < hi))
        .join(admins.select(F.col("admin_id").alias("__admin"), F.col("email")), whole_number("author_id") == F.col("__admin"))
        .join(team, "email")
        .groupBy("login", period_start("message_created_at", "week").alias("week_"))
        .agg(F.count_distinct("message_id").alias("messages_sent"))
    )
    logged = (
        task_logs.filter((F.col("created") >= lo) & (F.col("created") < hi))
        .select(F.lower("author_email").alias("__email"), "created")
        .join(team.select("login", F.lower("email").alias("__email")), "__email")
        .groupBy("login", period_start("created", "week").alias("week_"))
        .agg(F.count(F.lit(1)).alias("task_logs"))
    )
    return (
        densify_periods(sent, ["login"], "week_", "week", start_date, end_date, entities=team)
        .join(logged, ["login", "week_"], "left")
        .select("login", "week_", "messages_sent", "task_logs")
    )


AGENT_WEEKLY_ACTIVITY_GRID_SQL = """
WITH rng AS (SELECT min(CAST(created AS DATE)) AS lo, max(CAST(created AS DATE)) AS hi FROM task_logs),
a AS (SELECT DISTINCT login, email FROM agents),
w AS (SELECT a.login, CAST(d.d AS DATE) AS week_
      FROM a, rng, generate_series(CAST(date_trunc('week', rng.lo) AS TIMESTAMP),
                                   CAST(date_trunc('week', rng.hi) AS TIMESTAMP), INTERVAL 7 DAY) d(d)),
ms AS (SELECT a.login, CAST(date_trunc('week', m.message_created_at) AS DATE) AS week_,
              count(DISTINCT m.message_id) AS n
       FROM ticket_messages m JOIN admins ad ON TRY_CAST(m.author_id AS BIGINT) = ad.admin_id
       JOIN a ON a.email = ad.email, rng
       WHERE CAST(m.message_created_at AS DATE) BETWEEN rng.lo AND rng.hi GROUP BY 1, 2),
tl AS (SELECT a.login, CAST(date_trunc('week', l.created) AS DATE) AS week_, count(*) AS n
       FROM task_logs l JOIN a ON lower(l.author_email) = lower(a.email), rng
       WHERE CAST(l.created AS DATE) BETWEEN rng.lo AND rng.hi GROUP BY 1, 2)
SELECT w.login, w.week_, CAST(ms.n AS BIGINT) AS messages_sent, CAST(tl.n AS BIGINT) AS task_logs
FROM w LEFT JOIN ms USING (login, week_) LEFT JOIN tl USING (login, week_)
"""


def agent_weekly_activity_grid_job(
    spark: SparkSession, data_dir: str, start_date: date | str | None = None, end_date: date | str | None = None
) -> DataFrame:
    """The weekly grid over the given range, by default the span of the task logs."""
    prepare(spark)
    logs = read_table(spark, data_dir, "task_logs")
    if start_date is None or end_date is None:
        row = logs.agg(F.min(day_of("created")), F.max(day_of("created"))).first()
        start_date, end_date = start_date or row[0], end_date or row[1]
    return agent_weekly_activity_grid(
        read_table(spark, data_dir, "agents"),
        read_table(spark, data_dir, "admins"),
        read_table(spark, data_dir, "ticket_messages"),
        logs,
        start_date,
        end_date,
    )
