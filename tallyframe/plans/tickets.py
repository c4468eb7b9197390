"""Chat-ticket reports: latest messages, response times, gaps, participants,
status, volumes, heavy authors, text extraction and data checks.

Copies of one message share its ``message_id`` and are identical, so
"distinct messages" is a count of distinct ids.  Per-ticket picks use
``max(struct(...))`` aggregates rather than row windows: they combine
map-side, so a ticket with a huge conversation never reaches one task raw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_of, minutes_between, seconds_between
from tallyframe.functions.text import split_field, starts_with
from tallyframe.operators.calendar import previous_in_time
from tallyframe.operators.text import explode_matches
from tallyframe.plans import rules
from tallyframe.plans.support import is_agent_reply
from tallyframe.session import checkpoint_dir, prepare, spread
from tallyframe.sources.tables import read_table

MESSAGE_COLUMNS = ["message_id", "ticket_id", "author_id", "type", "message_body", "message_created_at"]

# A dollar sign followed by one to four word characters (letters of any
# script, decimal digits, underscore), captured without the dollar sign.
TICKER_PATTERN = r"\$([\p{L}\p{Nd}_]{1,4})"

# Message types that change a ticket's open or closed state.
STATE_CHANGE_TYPES = ("close", "open", "note_and_reopen")


def _customer(author: Column) -> Column:
    return starts_with(author, rules.CUSTOMER_PREFIX)


def _reply(df: DataFrame) -> Column:
    return is_agent_reply(F.col("author_id"), F.col("message_body"), F.col("type"))


def distinct_messages(ticket_messages: DataFrame) -> DataFrame:
    """One row per ``message_id`` (copies are identical, so any one stands)."""
    return ticket_messages.dropDuplicates(["message_id"])


def latest_message_per_ticket(ticket_messages: DataFrame) -> DataFrame:
    """The latest message of each ticket (ties to the largest id), all six columns."""
    latest = ticket_messages.groupBy("ticket_id").agg(
        F.max(
            F.struct("message_created_at", "message_id", "author_id", "type", "message_body")
        ).alias("m")
    )
    return latest.select(
        F.col("m.message_id").alias("message_id"),
        "ticket_id",
        F.col("m.author_id").alias("author_id"),
        F.col("m.type").alias("type"),
        F.col("m.message_body").alias("message_body"),
        F.col("m.message_created_at").alias("message_created_at"),
    )


LATEST_MESSAGE_PER_TICKET_SQL = """
SELECT message_id, ticket_id, author_id, type, message_body, message_created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY message_created_at DESC, message_id DESC) AS rn
  FROM ticket_messages) WHERE rn = 1
"""


def latest_message_per_ticket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return latest_message_per_ticket(read_table(spark, data_dir, "ticket_messages"))


def ticket_first_response_minutes(ticket_messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """Minutes from a ticket's first customer message to the first agent reply after it."""
    first_customer = (
        ticket_messages.filter(_customer(F.col("author_id")))
        .groupBy("ticket_id")
        .agg(F.min("message_created_at").alias("first_customer_at"))
        .join(tickets.select("ticket_id"), "ticket_id", "left_semi")
    )
    replies = ticket_messages.filter(_reply(ticket_messages)).select(
        "ticket_id", F.col("message_created_at").alias("reply_at")
    )
    after = (
        first_customer.join(replies, "ticket_id")
        .filter(F.col("reply_at") >= F.col("first_customer_at"))
        .groupBy("ticket_id")
        .agg(F.min("reply_at").alias("first_reply_at"))
    )
    out = first_customer.join(after, "ticket_id", "left")
    return out.select(
        "ticket_id",
        "first_customer_at",
        "first_reply_at",
        minutes_between("first_customer_at", "first_reply_at").alias("response_minutes"),
    )


TICKET_FIRST_RESPONSE_MINUTES_SQL = """
WITH c AS (SELECT ticket_id, min(message_created_at) AS first_customer_at FROM ticket_messages
           WHERE author_id LIKE '6%' AND ticket_id IN (SELECT ticket_id FROM tickets) GROUP BY 1),
r AS (SELECT c.ticket_id, min(m.message_created_at) AS first_reply_at FROM c JOIN ticket_messages m
        ON m.ticket_id = c.ticket_id AND m.message_created_at >= c.first_customer_at
      WHERE m.author_id LIKE '5%' AND m.message_body IS NOT NULL AND m.type NOT IN ('note', 'note_and_reopen')
      GROUP BY 1)
SELECT c.ticket_id, c.first_customer_at, r.first_reply_at,
       (epoch_us(r.first_reply_at) - epoch_us(c.first_customer_at)) / 60000000.0 AS response_minutes
FROM c LEFT JOIN r USING (ticket_id)
"""


def ticket_first_response_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_first_response_minutes(
        read_table(spark, data_dir, "ticket_messages"), read_table(spark, data_dir, "tickets")
    )


def ticket_message_gaps(ticket_messages: DataFrame) -> DataFrame:
    """For each distinct message, the previous message of its ticket and the gap in seconds.

    The previous message is found within the ticket's hour first and across
    hours from a per-hour summary, so one very busy ticket does not sort all
    of its messages in a single task.
    """
    msgs = distinct_messages(ticket_messages).select("message_id", "ticket_id", "message_created_at")
    prev = previous_in_time(msgs, ["ticket_id"], "message_created_at", "message_id")
    return prev.select(
        "message_id",
        "ticket_id",
        "prev_message_id",
        seconds_between("prev_message_created_at", "message_created_at").alias("gap_seconds"),
    )


TICKET_MESSAGE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT message_id, ticket_id, message_created_at FROM ticket_messages)
SELECT message_id, ticket_id,
       lag(message_id) OVER w AS prev_message_id,
       (epoch_us(message_created_at) - epoch_us(lag(message_created_at) OVER w)) / 1000000.0 AS gap_seconds
FROM m WINDOW w AS (PARTITION BY ticket_id ORDER BY message_created_at, message_id)
"""


def ticket_message_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_message_gaps(read_table(spark, data_dir, "ticket_messages"))


def _ticket_stats(ticket_messages: DataFrame) -> DataFrame:
    """Per ticket: distinct messages, distinct customer messages, and whether an agent replied.

    Copies are folded per (ticket, message) first and then counted per
    ticket; both steps combine map-side, so neither the rows are doubled
    for two distinct counts nor a busy ticket reaches one task raw.
    """
    per_message = ticket_messages.groupBy("ticket_id", "message_id").agg(
        F.max(_customer(F.col("author_id"))).alias("__customer"),
        F.max(_reply(ticket_messages)).alias("__reply"),
    )
    return per_message.groupBy("ticket_id").agg(
        F.count("message_id").alias("messages_count"),
        F.count(F.when(F.col("__customer"), F.lit(1))).alias("customer_messages"),
        F.max("__reply").alias("__replied"),
    )


def tickets_without_agent_reply(tickets: DataFrame, ticket_messages: DataFrame) -> DataFrame:
    """Tickets that never got an agent reply, with their message counts (0 when none)."""
    stats = _ticket_stats(ticket_messages)
    out = tickets.join(stats, "ticket_id", "left").filter(~F.coalesce(F.col("__replied"), F.lit(False)))
    return out.select(
        "ticket_id",
        "source_delivered_as",
        F.coalesce("messages_count", F.lit(0)).cast("bigint").alias("messages_count"),
        F.coalesce("customer_messages", F.lit(0)).cast("bigint").alias("customer_messages"),
    )


TICKETS_WITHOUT_AGENT_REPLY_SQL = """
SELECT t.ticket_id, t.source_delivered_as,
       CAST(count(DISTINCT m.message_id) AS BIGINT) AS messages_count,
       CAST(count(DISTINCT CASE WHEN m.author_id LIKE '6%' THEN m.message_id END) AS BIGINT) AS customer_messages
FROM tickets t LEFT JOIN ticket_messages m USING (ticket_id)
WHERE t.ticket_id NOT IN (
  SELECT ticket_id FROM ticket_messages
  WHERE author_id LIKE '5%' AND message_body IS NOT NULL AND type NOT IN ('note', 'note_and_reopen'))
GROUP BY 1, 2
"""


def tickets_without_agent_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tickets_without_agent_reply(
        read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "ticket_messages")
    )


def ticket_participants(ticket_messages: DataFrame) -> DataFrame:
    """Per ticket: sorted distinct authors, their number, and distinct messages."""
    out = ticket_messages.groupBy("ticket_id").agg(
        F.sort_array(F.collect_set("author_id")).alias("authors"),
        F.count_distinct("message_id").alias("messages_count"),
    )
    return out.select("ticket_id", "authors", F.size("authors").cast("int").alias("authors_count"), "messages_count")


TICKET_PARTICIPANTS_SQL = """
SELECT ticket_id, coalesce(list_sort(list(DISTINCT author_id) FILTER (WHERE author_id IS NOT NULL)), []) AS authors,
       CAST(count(DISTINCT author_id) AS INTEGER) AS authors_count, CAST(count(DISTINCT message_id) AS BIGINT) AS messages_count
FROM ticket_messages GROUP BY 1
"""


def ticket_participants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_participants(read_table(spark, data_dir, "ticket_messages"))


def redelivered_messages(ticket_messages: DataFrame) -> DataFrame:
    """Data check: messages delivered more than once, with their copy counts."""
    out = ticket_messages.groupBy("message_id").agg(
        F.min("ticket_id").alias("ticket_id"),
        F.min("message_created_at").alias("message_created_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return out.filter(F.col("copies") > 1)


REDELIVERED_MESSAGES_SQL = """
SELECT message_id, min(ticket_id) AS ticket_id, min(message_created_at) AS message_created_at,
       CAST(count(*) AS BIGINT) AS copies
FROM ticket_messages GROUP BY 1 HAVING count(*) > 1
"""


def redelivered_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return redelivered_messages(read_table(spark, data_dir, "ticket_messages"))


def ticket_volume_daily(tickets: DataFrame, ticket_messages: DataFrame) -> DataFrame:
    """New tickets per day of their first message and lower-cased source."""
    starts = ticket_messages.groupBy("ticket_id").agg(
        F.min("message_created_at").alias("__start"),
        F.max(_customer(F.col("author_id"))).alias("__customer"),
    )
    joined = tickets.join(starts, "ticket_id")
    return joined.groupBy(day_of("__start").alias("date_"), F.lower("source_delivered_as").alias("source")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("__customer"), F.lit(1))).alias("with_customer_reply"),
    )


TICKET_VOLUME_DAILY_SQL = """
WITH s AS (SELECT ticket_id, min(message_created_at) AS st, bool_or(coalesce(author_id LIKE '6%', false)) AS cust
           FROM ticket_messages GROUP BY 1)
SELECT CAST(s.st AS DATE) AS date_, lower(t.source_delivered_as) AS source,
       CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) FILTER (WHERE s.cust) AS BIGINT) AS with_customer_reply
FROM tickets t JOIN s USING (ticket_id) GROUP BY 1, 2
"""


def ticket_volume_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_volume_daily(read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "ticket_messages"))


def ticket_status(tickets: DataFrame, ticket_messages: DataFrame) -> DataFrame:
    """Open or closed state of each ticket from its last state-changing message."""
    change = F.col("type").isin(*STATE_CHANGE_TYPES)
    stats = ticket_messages.groupBy("ticket_id").agg(
        F.max(F.when(change, F.struct("message_created_at", "message_id", "type"))).alias("last"),
        F.count_distinct("message_id").alias("messages_count"),
    )
    out = tickets.select("ticket_id").join(stats, "ticket_id", "left")
    status = F.when(F.col("last.type") == "close", F.lit("closed")).otherwise(F.lit("open"))
    return out.select(
        "ticket_id",
        status.alias("status"),
        F.col("last.message_created_at").alias("last_change_at"),
        F.coalesce("messages_count", F.lit(0)).cast("bigint").alias("messages_count"),
    )


TICKET_STATUS_SQL = """
WITH c AS (
  SELECT ticket_id, type, message_created_at,
         row_number() OVER (PARTITION BY ticket_id ORDER BY message_created_at DESC, message_id DESC) AS rn
  FROM ticket_messages WHERE type IN ('close', 'open', 'note_and_reopen')),
n AS (SELECT ticket_id, count(DISTINCT message_id) AS k FROM ticket_messages GROUP BY 1)
SELECT t.ticket_id, CASE WHEN c.type = 'close' THEN 'closed' ELSE 'open' END AS status,
       c.message_created_at AS last_change_at, CAST(coalesce(n.k, 0) AS BIGINT) AS messages_count
FROM tickets t LEFT JOIN c ON c.ticket_id = t.ticket_id AND c.rn = 1 LEFT JOIN n ON n.ticket_id = t.ticket_id
"""


def ticket_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_status(read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "ticket_messages"))


def approx_top_message_authors(ticket_messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors writing at least ``share`` of all distinct messages, with their counts.

    Messages are deduplicated by id (a shuffle on the id, which spreads
    evenly), then counted per author with map-side combining, so a bot
    author with a large share of rows costs one partial count per task.
    The total is a scalar subquery, not a global window.  Counts are exact,
    which meets any tolerance.
    """
    msgs = distinct_messages(ticket_messages.select("message_id", "author_id"))
    authors = msgs.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("messages_est")
    )
    total = msgs.agg(F.count(F.lit(1))).scalar()
    return authors.filter(F.col("messages_est") >= total * F.lit(share))


def approx_top_message_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx_top_message_authors(read_table(spark, data_dir, "ticket_messages"))


def ticket_backlog_daily(tickets: DataFrame, ticket_messages: DataFrame) -> DataFrame:
    """Tickets open at the end of every day, with those started, closed and reopened that day.

    A ticket starts with its first message.  It is closed at the end of a day
    if the last of its state-changing messages so far is a ``close``.  Every
    day on which that changes becomes a step of +1 or -1, and the backlog is
    the running total of the steps, so no ticket is expanded over the days
    that it stays open.  Messages are reduced to one row for each ticket and
    day before they meet the tickets, whose ids are never held whole in memory.
    """
    change = F.col("type").isin(*STATE_CHANGE_TYPES)
    per_day = ticket_messages.groupBy("ticket_id", day_of("message_created_at").alias("date_")).agg(
        F.max(F.when(change, F.struct("message_created_at", "message_id", "type"))).alias("__last")
    )
    per_day = spread(per_day, "ticket_id").join(tickets.select("ticket_id").distinct().hint("merge"), "ticket_id")
    w = Window.partitionBy("ticket_id").orderBy("date_")
    closed = F.last(F.col("__last.type") == "close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    states = per_day.select("ticket_id", "date_", F.coalesce(closed, F.lit(False)).alias("closed"))
    before = F.lag("closed").over(w)  # NULL on the day the ticket starts
    steps = states.select("date_", "closed", before.alias("before"))
    daily = steps.groupBy("date_").agg(
        F.count_if(F.col("before").isNull()).alias("started"),
        F.count_if(F.col("closed") & ~F.coalesce("before", F.lit(False))).alias("closed"),
        F.count_if(~F.col("closed") & F.col("before")).alias("reopened"),
    )
    # From here on there is one row for each day.
    days = Window.orderBy("date_")
    until = F.coalesce(F.date_sub(F.lead("date_").over(days), 1), F.col("date_"))
    open_now = F.sum(F.col("started") + F.col("reopened") - F.col("closed")).over(days)
    runs = daily.withColumns({"open_tickets": open_now, "until": until}).select(
        "started", "closed", "reopened", "open_tickets", F.posexplode(F.sequence("date_", "until")).alias("at", "date_")
    )

    def that_day(name: str) -> Column:
        return F.when(F.col("at") == 0, F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name)

    return runs.select("date_", that_day("started"), that_day("closed"), that_day("reopened"), "open_tickets")


TICKET_BACKLOG_DAILY_SQL = """
WITH m AS (SELECT DISTINCT ticket_id, message_id, type, message_created_at AS t FROM ticket_messages
           WHERE ticket_id IN (SELECT ticket_id FROM tickets)),
d AS (SELECT CAST(unnest(generate_series(min(t)::DATE::TIMESTAMP, max(t)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date_ FROM m),
s AS (SELECT ticket_id, CAST(min(t) AS DATE) AS first_day FROM m GROUP BY 1),
c AS (SELECT ticket_id, t, type, row_number() OVER (PARTITION BY ticket_id, t::DATE ORDER BY t DESC, message_id DESC) AS rn
      FROM m WHERE type IN ('close', 'open', 'note_and_reopen')),
e AS (SELECT d.date_, s.ticket_id, s.first_day, coalesce(last_type = 'close', false) AS closed
      FROM d JOIN s ON s.first_day <= d.date_
      LEFT JOIN LATERAL (SELECT arg_max(type, t) AS last_type FROM c
                         WHERE c.rn = 1 AND c.ticket_id = s.ticket_id AND c.t < d.date_ + INTERVAL 1 DAY) ON true),
p AS (SELECT *, lag(closed) OVER (PARTITION BY ticket_id ORDER BY date_) AS before FROM e)
SELECT date_, count(*) FILTER (WHERE date_ = first_day) AS started,
       count(*) FILTER (WHERE closed AND NOT coalesce(before, false)) AS closed,
       count(*) FILTER (WHERE NOT closed AND before) AS reopened, count(*) FILTER (WHERE NOT closed) AS open_tickets
FROM p GROUP BY 1
"""


def ticket_backlog_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_backlog_daily(read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "ticket_messages"))


# --------------------------------------------------------------------------- text


def stock_tickers(ticket_messages: DataFrame, pattern: str = TICKER_PATTERN) -> DataFrame:
    """One row per dollar-sign ticker mention in message bodies, without the ``$``."""
    rows = ticket_messages.select("message_id", "ticket_id", "message_created_at", "message_body")
    return explode_matches(rows, "message_body", pattern, "stock_ticker", group=1).drop("message_body")


STOCK_TICKERS_SQL = r"""
SELECT message_id, ticket_id, message_created_at,
       unnest(regexp_extract_all(message_body, '\$([\p{L}\p{Nd}_]{1,4})', 1)) AS stock_ticker
FROM ticket_messages
"""


def stock_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return stock_tickers(read_table(spark, data_dir, "ticket_messages"))


def description_ids(ticket_messages: DataFrame, marker: str = "ID ", part: int = 2) -> DataFrame:
    """The ``part``-th field of each message body split on ``marker`` (empty when absent)."""
    return ticket_messages.select(
        "message_id", "ticket_id", split_field("message_body", marker, part).alias("extracted_id")
    )


DESCRIPTION_IDS_SQL = """
SELECT message_id, ticket_id, split_part(message_body, 'ID ', 2) AS extracted_id FROM ticket_messages
"""


def description_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return description_ids(read_table(spark, data_dir, "ticket_messages"))


# A run of letters of any script; digits, marks and everything else separate words.
LETTERS = r"\p{L}+"


def distinctive_ticket_terms(tickets: DataFrame, ticket_messages: DataFrame) -> DataFrame:
    """Words that tickets of one source use more often than all other tickets, with a log-likelihood score.

    The score compares how often a source has the word, and how often the
    others do, with what the share of the source in all words would suggest;
    twice the log of that likelihood ratio is large where chance hardly makes
    such a difference.  Words are counted per source and term once, in
    tasks; the four figures of the test then come from those counts, which
    are kept in the checkpoint folder so that no text is read again.
    """
    words = distinct_messages(ticket_messages.filter(F.col("message_body").isNotNull()).select("message_id", "ticket_id", "message_body"))
    sources = tickets.select("ticket_id", F.lower("source_delivered_as").alias("source"))
    terms = explode_matches(words.join(sources, "ticket_id").select("source", "message_body"), "message_body", LETTERS, "term")
    checkpoint_dir(terms.sparkSession)
    counts = terms.groupBy("source", F.lower("term").alias("term")).agg(F.count(F.lit(1)).alias("a")).checkpoint(eager=True)

    per_source = counts.groupBy("source").agg(F.sum("a").alias("c"))
    total = per_source.agg(F.sum("c")).scalar()
    per_term = counts.groupBy("term").agg(F.sum("a").alias("both"))
    named = counts.join(per_source.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    figures = named.join(per_term, "term").select(
        "source", "term", "a", (F.col("both") - F.col("a")).alias("b"), F.col("c"), (total - F.col("c")).alias("d")
    )
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    expected = (a + b) / (c + d)
    rest = F.when(F.col("b") > 0, b * F.ln(b / (d * expected))).otherwise(F.lit(0.0))
    more_common = F.col("a").cast("decimal(19,0)") * F.col("d") > F.col("b").cast("decimal(19,0)") * F.col("c")
    return figures.filter(more_common).select(
        "source",
        "term",
        F.col("a").alias("term_count"),
        F.col("b").alias("other_count"),
        F.round(2 * (a * F.ln(a / (c * expected)) + rest), 2).alias("score"),
    )


DISTINCTIVE_TICKET_TERMS_SQL = r"""
WITH m AS (SELECT DISTINCT message_id, ticket_id, message_body FROM ticket_messages WHERE message_body IS NOT NULL),
w AS (SELECT lower(t.source_delivered_as) AS source, lower(unnest(regexp_extract_all(message_body, '\p{L}+'))) AS term
      FROM m JOIN tickets t USING (ticket_id)),
n AS (SELECT source, term, count(*) AS a FROM w GROUP BY 1, 2),
f AS (SELECT source, term, a, sum(a) OVER (PARTITION BY term) - a AS b, sum(a) OVER (PARTITION BY source) AS c,
             sum(a) OVER () - sum(a) OVER (PARTITION BY source) AS d FROM n)
SELECT source, term, CAST(a AS BIGINT) AS term_count, CAST(b AS BIGINT) AS other_count,
       round(2 * (a * ln(a / (c * (a + b) / (c + d))) + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END), 2) AS score
FROM f WHERE a * d > b * c
"""


def distinctive_ticket_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return distinctive_ticket_terms(read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "ticket_messages"))
