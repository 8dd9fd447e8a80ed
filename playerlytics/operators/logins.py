"""Logins: absences, sliding counts of active players, weekly cohorts, and what players did after they were scored.

Timed questions start from the first and last login of each player and day, at most a row for each day,
whatever a player's share of the log. These rows fold by minimum and maximum, so repeated and late records
need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlytics.operators.activity import DAY_MICROS, DAYS
from playerlytics.operators.evaluation import roc_auc


def login_spans(log: DataFrame) -> DataFrame:
    """``player_id``, ``day`` (since 1970, UTC), and the ``first`` and ``last`` login of that day.

    A login is a session of more than 0 minutes.
    """
    login = (F.col("kind") == "session") & (F.col("minutes") > 0) & ~F.isnan("minutes")
    day = F.floor(F.unix_micros("ts") / DAY_MICROS).cast("long")
    return log.filter(login).groupBy("player_id", day.alias("day")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def absences(spans: DataFrame, days: int = 7) -> DataFrame:
    """Every time that a player did not log in for ``days``: ``last_login``, ``due_at`` and ``returned_at``.

    Each player's last absence counts although it may end before it falls due. No absence begins before
    the last login of a day, so the spans tell them all.
    """
    after = F.lead("first").over(Window.partitionBy("player_id").orderBy("day"))
    due = F.col("last") + F.make_dt_interval(days=F.lit(days))
    found = spans.select("player_id", F.col("last").alias("last_login"), due.alias("due_at"), after.alias("returned_at"))
    return found.filter(F.col("returned_at").isNull() | (F.col("returned_at") > F.col("due_at")))


def in_force(moments: DataFrame, predictions: DataFrame, at: str) -> DataFrame:
    """Adds ``prediction``, the player's newest prediction at the moment ``at``; moments without one are left out."""
    scores = predictions.select("player_id", F.struct("predicted_at", "prediction_id", "churn_probability", "risk_level").alias("p"))
    known = moments.join(scores, "player_id").filter(F.col("p.predicted_at") <= F.col(at))
    return known.groupBy(*moments.columns).agg(F.max("p").alias("prediction"))


def active_players(player_days: DataFrame, days: int = DAYS) -> DataFrame:
    """Players active on each day, in the 7 and in the 30 days up to it, with the day's payers and revenue.

    A login day counts for a window from that day until the window has passed or the player's next login day takes over. So
    each login adds one player at its start and takes one away at its end, and running sums give exact distinct counts.
    """
    spine = player_days.sparkSession.range(days).select(F.col("id").cast("int").alias("day"))
    sizes = {"dau": 1, "wau": 7, "mau": 30}
    after = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    logins = player_days.filter("login").select("day", after.alias("next"))
    ends = [F.struct(F.least(F.col("day") + n, "next").alias("day"), *[F.lit(-int(k == name)).alias(k) for k in sizes]) for name, n in sizes.items()]
    starts = F.struct("day", *[F.lit(1).alias(k) for k in sizes])
    changes = logins.select(F.explode(F.array(starts, *ends)).alias("c")).select("c.*").groupBy("day").agg(*[F.sum(k).alias(k) for k in sizes])
    money = player_days.groupBy("day").agg(F.count_if(F.col("purchases") > 0).alias("payers"), F.sum("purchase_amount").alias("revenue"))
    so_far = Window.orderBy("day")  # one row per day
    counted = spine.join(changes, "day", "left").join(money, "day", "left").withColumns({k: F.coalesce(F.sum(k).over(so_far), F.lit(0)) for k in sizes})
    return counted.select(
        "day", *sizes, F.try_divide(F.col("dau").cast("double"), F.col("mau").cast("double")).alias("stickiness"),
        F.coalesce("payers", F.lit(0)).alias("payers"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    ).orderBy("day")


def login_retention(player_days: DataFrame, days: int = DAYS) -> DataFrame:
    """How many players of each weekly cohort, by first login, logged in again in each later week, weeks with none included."""
    last_week = (days - 1) // 7
    weeks = player_days.filter("login").groupBy("player_id").agg(F.collect_set(F.floor(F.col("day") / 7).cast("int")).alias("weeks"))
    own = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = own.groupBy("cohort_week", (F.col("week") - F.col("cohort_week")).alias("weeks_later")).agg(F.count("*").alias("active"))
    sizes = active.filter("weeks_later = 0").select("cohort_week", F.col("active").alias("cohort_size"))
    grid = sizes.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), F.lit(last_week) - F.col("cohort_week"))))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", count.alias("active"), (count / F.col("cohort_size")).alias("retention")
    ).orderBy("cohort_week", "weeks_later")


def score_backtest(predictions: DataFrame, log: DataFrame, days: int = 7) -> DataFrame:
    """Compares each scoring batch with what its players did in the ``days`` after it.

    Counts the players who had logged in during the ``days`` before; they churned if they did not log in
    during the ``days`` after. Batches whose time after is not over are left out. Predictions meet only the logins
    of the few weeks around them.
    """
    latest = log.agg(F.max("ts").alias("latest"))
    span, week = F.make_dt_interval(days=F.lit(days)), days * DAY_MICROS
    at = F.col("predicted_at")
    scored = predictions.join(F.broadcast(latest), at + span <= F.col("latest")).select("prediction_id", "player_id", "predicted_at", "churn_probability")
    bucket = F.floor(F.unix_micros(at) / week)
    scored = scored.withColumn("week", F.explode(F.sequence(bucket - 1, bucket + 1)))
    spans = login_spans(log).withColumn("week", F.floor(F.col("day") / days))
    before = (F.col("last") >= at - span) & (F.col("first") < at)
    after = (F.col("last") >= at) & (F.col("first") < at + span)
    seen = scored.join(spans, ["player_id", "week"]).groupBy("prediction_id", "predicted_at", "churn_probability").agg(F.bool_or(before).alias("before"), F.bool_or(after).alias("after"))
    rows = seen.filter("before").select("predicted_at", "churn_probability", (~F.col("after")).cast("int").alias("is_churned"))
    hit, said, gone = F.count_if((F.col("churn_probability") >= 0.5) & (F.col("is_churned") == 1)), F.count_if(F.col("churn_probability") >= 0.5), F.sum("is_churned")
    share = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    found = rows.groupBy("predicted_at").agg(
        F.count("*").alias("n"), gone.alias("churned"), F.avg("is_churned").alias("churn_rate"), F.avg("churn_probability").alias("mean_score"),
        share(hit, said).alias("precision"), share(hit, gone).alias("recall"),
    )
    aucs = roc_auc(rows, group=["predicted_at"]).select("predicted_at", "auc")
    return found.join(aucs, "predicted_at", "left").orderBy("predicted_at")


#: What is known of a player at a cutoff day, from the days before it.
IDLE_INPUTS = ["days_7", "days_28", "minutes_7", "minutes_28", "sessions_7", "purchases_28", "since_login", "first_login"]


def weekly_outlook(player_days: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Players who logged in during the week before each of ``cutoffs``: ``IDLE_INPUTS`` from the 28 days before, and ``idle``,
    whether they did not log in during the week from the cutoff on. One pass over the log's days serves all cutoffs."""
    cutoff = F.explode(F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: F.col("day").between(c - 28, c + 6))).alias("cutoff")
    rows = player_days.select("*", cutoff).withColumn("ago", F.col("cutoff") - F.col("day"))
    past, week, login = F.col("ago") > 0, F.col("ago").between(1, 7), F.col("login")
    total = lambda column, when: F.coalesce(F.round(F.sum(F.when(when, F.col(column))), 2), F.lit(0)).cast("double")
    found = rows.groupBy("player_id", "cutoff").agg(
        F.count_if(week & login).cast("double").alias("days_7"), F.count_if(past & login).cast("double").alias("days_28"),
        total("minutes", week).alias("minutes_7"), total("minutes", past).alias("minutes_28"),
        total("sessions", week).alias("sessions_7"), total("purchases", past).alias("purchases_28"),
        F.min(F.when(past & login, F.col("ago"))).cast("double").alias("since_login"), F.max(F.when(past & login, F.col("ago"))).cast("double").alias("first_login"),
        (~F.coalesce(F.bool_or(~past & login), F.lit(False))).alias("idle"),
    )
    return found.filter("days_7 > 0")
