"""Feature-flag experiments: enrolment, daily series, carried-forward values and
permissions, exposure counts and value filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import day_of
from tallyframe.functions.text import decimal_number
from tallyframe.operators.calendar import date_spine, forward_fill
from tallyframe.operators.metrics import first_exposure
from tallyframe.operators.text import filter_by_patterns, first_match
from tallyframe.session import prepare
from tallyframe.sources.tables import read_table

# Flag of the experiment the jobs report on when the caller names none.
DEFAULT_FLAG = "AB_PROMPT"

# A/B-style flag types: "AB", any one character, anything (LIKE syntax, case-sensitive).
AB_FLAG_LIKE = "AB_%"


def _as_of(as_of: date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def experiment_first_exposure(flag_events: DataFrame, flag: str) -> DataFrame:
    """First exposure date per user and non-zero numeric arm of ``flag``.

    The arm is the flag value read as a decimal (spaces allowed); other
    values, arm 0 and unknown users drop.  Arm 1 is ``Control``.
    """
    events = flag_events.filter(F.col("feature_flag_type") == flag)
    out = first_exposure(events, "user_id", decimal_number("feature_flag_value"), "event_at")
    return out.select("user_id", "arm", "experiment_group", "experiment_start")


EXPERIMENT_FIRST_EXPOSURE_SQL = """
SELECT user_id, TRY_CAST(trim(feature_flag_value) AS DECIMAL(38,10)) AS arm,
       CASE WHEN TRY_CAST(trim(feature_flag_value) AS DECIMAL(38,10)) = 1 THEN 'Control' ELSE 'Test' END
         AS experiment_group,
       CAST(min(event_at) AS DATE) AS experiment_start
FROM flag_events
WHERE feature_flag_type = 'AB_PROMPT' AND user_id IS NOT NULL
  AND TRY_CAST(trim(feature_flag_value) AS DECIMAL(38,10)) <> 0
GROUP BY 1, 2, 3
"""


def experiment_first_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return experiment_first_exposure(read_table(spark, data_dir, "flag_events"), DEFAULT_FLAG)


def enrolment(flag_events: DataFrame, flag: str) -> DataFrame:
    """Enrolled users per arm label, starting at the earliest exposure of that label."""
    return (
        experiment_first_exposure(flag_events, flag)
        .groupBy("user_id", "experiment_group")
        .agg(F.min("experiment_start").alias("experiment_start"))
    )


def experiment_daily_enrollment(
    flag_events: DataFrame, flag: str, as_of: date | str | None = None
) -> DataFrame:
    """One row per enrolled user, arm label and day from first exposure through ``as_of``."""
    users = enrolment(flag_events, flag)
    days = date_spine(users, F.col("experiment_start"), _as_of(as_of))
    return days.select("date_", "user_id", "experiment_group")


EXPERIMENT_DAILY_ENROLLMENT_SQL = """
WITH f AS (SELECT user_id, TRY_CAST(trim(feature_flag_value) AS DECIMAL(38,10)) AS arm, event_at
           FROM flag_events WHERE feature_flag_type = 'AB_PROMPT' AND user_id IS NOT NULL),
e AS (SELECT user_id, CASE WHEN arm = 1 THEN 'Control' ELSE 'Test' END AS g, CAST(min(event_at) AS DATE) AS s
      FROM f WHERE arm <> 0 GROUP BY 1, 2)
SELECT CAST(d.d AS DATE) AS date_, e.user_id, e.g AS experiment_group
FROM e, generate_series(CAST(e.s AS TIMESTAMP), CAST(current_date AS TIMESTAMP), INTERVAL 1 DAY) d(d)
"""


def experiment_daily_enrollment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return experiment_daily_enrollment(read_table(spark, data_dir, "flag_events"), DEFAULT_FLAG)


def flag_value_daily_filled(flag_events: DataFrame, as_of: date | str) -> DataFrame:
    """Per user, flag and day since its first event, the last value seen, carried forward.

    Each day's value is the latest non-NULL value up to that day's end (the
    greatest string among events at one instant).  ``changed`` marks the
    first day and every day whose value differs from the day before.

    The carry runs over event days only: each event day opens a run that
    lasts until the next event day (or ``as_of``), and the runs are then
    expanded into days by a generator.  The window therefore sorts one row
    per active day, not one per calendar day.
    """
    keys = ["user_id", "feature_flag_type"]
    end = F.lit(as_of).cast("date")
    value = F.col("feature_flag_value")
    event_days = (
        flag_events.filter(F.col("user_id").isNotNull())
        .groupBy(*keys, day_of("event_at").alias("date_"))
        .agg(F.max(F.when(value.isNotNull(), F.struct("event_at", value.alias("v")))).alias("__last"))
        .withColumn("value", F.col("__last.v"))
    )
    w = Window.partitionBy(*keys).orderBy("date_")
    filled = F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    runs = event_days.select(*keys, "date_", filled.alias("value"))
    runs = runs.select(
        *keys,
        "date_",
        "value",
        F.least(F.coalesce(F.date_sub(F.lead("date_").over(w), 1), end), end).alias("__run_end"),
        F.lag("value").over(w).alias("__prev"),
        (F.row_number().over(w) == 1).alias("__first"),
    )
    run_changed = F.col("__first") | ~F.col("__prev").eqNullSafe(F.col("value"))
    days = runs.select(
        *keys,
        "value",
        run_changed.alias("__changed"),
        F.posexplode(F.when(F.col("date_") <= F.col("__run_end"), F.sequence("date_", "__run_end"))).alias(
            "__pos", "date_"
        ),
    )
    return days.select(
        *keys, "date_", "value", ((F.col("__pos") == 0) & F.col("__changed")).alias("changed")
    )


def last_event_date(flag_events: DataFrame) -> date:
    """Date of the latest flag event, the default end of carried-forward series."""
    return flag_events.agg(F.max(day_of("event_at"))).first()[0]


def flag_value_daily_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    events = read_table(spark, data_dir, "flag_events")
    return flag_value_daily_filled(events, last_event_date(events))


def daily_active_flag_users(flag_events: DataFrame) -> DataFrame:
    """Distinct users and events per day and stored flag type."""
    return flag_events.groupBy(day_of("event_at").alias("date_"), "feature_flag_type").agg(
        F.count_distinct("user_id").alias("users_count"), F.count(F.lit(1)).alias("events_count")
    )


DAILY_ACTIVE_FLAG_USERS_SQL = """
SELECT CAST(event_at AS DATE) AS date_, feature_flag_type,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_count, CAST(count(*) AS BIGINT) AS events_count
FROM flag_events GROUP BY 1, 2
"""


def daily_active_flag_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return daily_active_flag_users(read_table(spark, data_dir, "flag_events"))


def approx_daily_flag_users(flag_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and flag type, a HyperLogLog++ estimate of distinct users and the exact event count."""
    return flag_events.groupBy(day_of("event_at").alias("date_"), "feature_flag_type").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_est"), F.count(F.lit(1)).alias("events_count")
    )


def approx_daily_flag_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return approx_daily_flag_users(read_table(spark, data_dir, "flag_events"))


def numeric_flag_values(flag_events: DataFrame, flag_like: str = AB_FLAG_LIKE) -> DataFrame:
    """A/B flag events whose value has a digit and no lower-case letter, with the first digit run."""
    kept = filter_by_patterns(
        flag_events.filter(F.col("feature_flag_type").like(flag_like)), "feature_flag_value", "[0-9]", "[a-z]"
    )
    return kept.select(
        "user_id",
        "event_at",
        "feature_flag_type",
        "feature_flag_value",
        F.array(first_match("feature_flag_value", "[0-9]+")).alias("digits"),
        F.lit(None).cast("array<string>").alias("strings"),
    )


NUMERIC_FLAG_VALUES_SQL = """
SELECT user_id, event_at, feature_flag_type, feature_flag_value,
       [regexp_extract(feature_flag_value, '[0-9]+')] AS digits, CAST(NULL AS VARCHAR[]) AS strings
FROM flag_events
WHERE feature_flag_type LIKE 'AB_%' AND regexp_matches(feature_flag_value, '[0-9]')
  AND NOT regexp_matches(feature_flag_value, '[a-z]')
"""


def numeric_flag_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return numeric_flag_values(read_table(spark, data_dir, "flag_events"))


def _permission_flags(permissions: DataFrame) -> DataFrame:
    """Permission events as 0/1 flags: 1 for authorized ads tracking or granted permissions."""
    return permissions.select(
        "user_id",
        "event_at",
        F.when(F.col("ad_tracking_enabled") == "authorized", 1).otherwise(0).alias("ad_tracking"),
        F.when(F.col("contacts_permissions") == "granted", 1).otherwise(0).alias("contacts_permission"),
        F.when(F.col("notifications_permissions") == "granted", 1).otherwise(0).alias("notifications_permission"),
    )


PERMISSIONS = ["ad_tracking", "contacts_permission", "notifications_permission"]


def experiment_permissions_daily(
    flag_events: DataFrame,
    user_permissions_granted: DataFrame,
    flag: str,
    as_of: date | str | None = None,
    *,
    seed_from_history: bool = False,
) -> DataFrame:
    """Per enrolled user, arm label and day since first exposure: three permissions as 0/1.

    The state on day one is that day's latest event, else 0 (earlier events
    are ignored; with ``seed_from_history=True`` the latest event on or
    before day one seeds it).  Later days take their own latest event, else
    the value carried forward within the same user and arm.  Several events
    in a day resolve to the latest one (ties: the greatest flags).

    Only day one and the days with events are shuffled and sorted: each of
    those rows opens a run that lasts until the next one (or ``as_of``), and
    the runs are expanded into days by a generator after the last shuffle,
    so the user-by-day grid is never moved between tasks.
    """
    users = enrolment(flag_events, flag)
    end = _as_of(as_of)
    flags = _permission_flags(user_permissions_granted.filter(F.col("user_id").isNotNull()))
    per_day = (
        flags.groupBy("user_id", day_of("event_at").alias("date_"))
        .agg(F.max(F.struct("event_at", *PERMISSIONS)).alias("__p"))
        .select("user_id", "date_", *[F.col(f"__p.{p}").alias(p) for p in PERMISSIONS])
    )
    enrolled = users.filter(F.col("experiment_start") <= end)
    if seed_from_history:
        first_state = (
            enrolled.join(per_day, "user_id", "left")
            .groupBy("user_id", "experiment_group", "experiment_start")
            .agg(
                F.max(
                    F.when(F.col("date_") <= F.col("experiment_start"), F.struct("date_", *PERMISSIONS))
                ).alias("__s")
            )
            .select("user_id", "experiment_group", "experiment_start", *[F.col(f"__s.{p}").alias(p) for p in PERMISSIONS])
        )
    else:
        first_state = enrolled.join(
            per_day.withColumnRenamed("date_", "experiment_start"), ["user_id", "experiment_start"], "left"
        )
    day_one = first_state.select(
        "user_id",
        "experiment_group",
        F.col("experiment_start").alias("date_"),
        *[F.coalesce(F.col(p), F.lit(0)).alias(p) for p in PERMISSIONS],
    )
    later = (
        enrolled.join(per_day, "user_id")
        .filter((F.col("date_") > F.col("experiment_start")) & (F.col("date_") <= end))
        .select("user_id", "experiment_group", "date_", *PERMISSIONS)
    )
    keys = ["user_id", "experiment_group"]
    changes = forward_fill(day_one.unionByName(later), keys, [F.col("date_")], PERMISSIONS)
    w = Window.partitionBy(*keys).orderBy("date_")
    run_end = F.coalesce(F.date_sub(F.lead("date_").over(w), 1), end)
    runs = changes.withColumn("__run_end", run_end)
    days = runs.select(*keys, *PERMISSIONS, F.explode(F.sequence("date_", "__run_end")).alias("date_"))
    return days.select("date_", "user_id", "experiment_group", *[F.col(p).cast("int") for p in PERMISSIONS])


def experiment_permissions_daily_job(spark: SparkSession, data_dir: str, flag: str = DEFAULT_FLAG, as_of: date | str | None = None) -> DataFrame:
    """Permissions of the experiment's users by day, by default up to the latest exposure on record."""
    prepare(spark)
    flags = read_table(spark, data_dir, "flag_events")
    as_of = as_of or flags.agg(F.to_date(F.max("event_at"))).first()[0]
    return experiment_permissions_daily(flags, read_table(spark, data_dir, "permission_events"), flag, as_of)


def experiment_permission_effect(
    flag_events: DataFrame,
    permission_events: DataFrame,
    flag: str,
    days: int = 30,
    as_of: date | str = "2024-12-31",
) -> DataFrame:
    """Share of Control and Test users who grant each permission ``days`` after enrolment, with a two-proportion test.

    Counts users of one group whose day is not after ``as_of``.  A user's
    state on that day is the latest report since enrolment, as
    :func:`experiment_permissions_daily` carries it forward, but it is looked
    up for that single day instead of building all days before it.  Always
    three rows; rates of an empty group are NULL, and so is the z-score where
    the pooled share is 0 or 1.
    """
    users = (
        enrolment(flag_events, flag)
        .groupBy("user_id")
        .agg(F.min("experiment_start").alias("start"), F.min("experiment_group").alias("group"), F.count(F.lit(1)).alias("groups"))
        .filter((F.col("groups") == 1) & (F.date_add("start", days) <= _as_of(as_of)))
    )
    reports = _permission_flags(permission_events).withColumn("day", day_of("event_at"))
    in_time = F.col("day").between(F.col("start"), F.date_add("start", days))
    states = (
        users.join(reports, "user_id", "left")
        .groupBy("user_id")
        .agg(F.first("group").alias("group"), F.max(F.when(in_time, F.struct("event_at", *PERMISSIONS))).alias("last"))
    )
    control, test = F.col("group") == "Control", F.col("group") == "Test"
    totals = states.agg(
        F.count_if(control).alias("c"),
        F.count_if(test).alias("t"),
        *[F.count_if(who & (F.col(f"last.{p}") == 1)).alias(f"{g}_{p}") for p in PERMISSIONS for g, who in (("c", control), ("t", test))],
    )
    rows = F.array(*[F.struct(F.lit(p).alias("permission"), F.col(f"c_{p}").alias("cg"), F.col(f"t_{p}").alias("tg")) for p in PERMISSIONS])
    control_rate, test_rate = F.try_divide("cg", "c"), F.try_divide("tg", "t")
    pooled = F.try_divide(F.col("cg") + F.col("tg"), F.col("c") + F.col("t"))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "c") + F.try_divide(F.lit(1), "t")))
    return totals.select("c", "t", F.inline(rows)).select(
        "permission",
        F.col("c").alias("control_users"),
        F.col("t").alias("test_users"),
        control_rate.alias("control_rate"),
        test_rate.alias("test_rate"),
        (test_rate - control_rate).alias("difference"),
        F.try_divide(test_rate - control_rate, spread).alias("z_score"),
    )


EXPERIMENT_PERMISSION_EFFECT_SQL = """
WITH f AS (SELECT user_id, TRY_CAST(trim(feature_flag_value) AS DECIMAL(38,10)) AS arm, event_at
           FROM flag_events WHERE feature_flag_type = 'AB_PROMPT' AND user_id IS NOT NULL),
u AS (SELECT user_id, CAST(min(event_at) AS DATE) AS s, min(arm = 1) AS is_control FROM f WHERE arm <> 0
      GROUP BY 1 HAVING count(DISTINCT arm = 1) = 1 AND CAST(min(event_at) AS DATE) + 30 <= DATE '2024-12-31'),
e AS (SELECT user_id, event_at, coalesce(ad_tracking_enabled = 'authorized', false) AS ad_tracking,
             coalesce(contacts_permissions = 'granted', false) AS contacts_permission,
             coalesce(notifications_permissions = 'granted', false) AS notifications_permission FROM permission_events),
r AS (SELECT u.user_id, is_control, e.* EXCLUDE (user_id), row_number() OVER (PARTITION BY u.user_id
        ORDER BY event_at DESC NULLS LAST, ad_tracking DESC, contacts_permission DESC, notifications_permission DESC) AS rn
      FROM u LEFT JOIN e ON e.user_id = u.user_id AND CAST(e.event_at AS DATE) BETWEEN s AND s + 30),
g AS (UNPIVOT (SELECT is_control, coalesce(ad_tracking, false)::INT AS ad_tracking, coalesce(contacts_permission, false)::INT AS contacts_permission,
                      coalesce(notifications_permission, false)::INT AS notifications_permission FROM r WHERE rn = 1)
      ON ad_tracking, contacts_permission, notifications_permission INTO NAME permission VALUE granted),
n AS (SELECT permission, count(*) FILTER (WHERE is_control) AS c, count(*) FILTER (WHERE NOT is_control) AS t,
             avg(granted) FILTER (WHERE is_control) AS cr, avg(granted) FILTER (WHERE NOT is_control) AS tr, avg(granted) AS p FROM g GROUP BY 1)
SELECT permission, c AS control_users, t AS test_users, cr AS control_rate, tr AS test_rate, tr - cr AS difference,
       (tr - cr) / nullif(sqrt(p * (1 - p) * (1 / c + 1 / t)), 0) AS z_score FROM n
"""


def experiment_permission_effect_job(
    spark: SparkSession, data_dir: str, flag: str = DEFAULT_FLAG, days: int = 30, as_of: date | str = "2024-12-31"
) -> DataFrame:
    prepare(spark)
    return experiment_permission_effect(
        read_table(spark, data_dir, "flag_events"), read_table(spark, data_dir, "permission_events"), flag, days, as_of
    )
