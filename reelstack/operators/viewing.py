"""Viewing analytics over the viewing logs, the catalogue and users.

The viewing logs are the largest table and one shared lobby account can own a large share
of them. Every report here therefore reduces the logs first — to distinct (user, day)
pairs, or to per-(title, month) or per-(title, user) partial aggregates — and only then
joins, ranks or windows. Windows are partitioned by keys whose partitions are bounded by
the calendar (days per user, titles per genre-month), never by raw log rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.functions.expressions import month_start, norm_text, norm_upper
from reelstack.session import tasks_for
from reelstack.sources.tables import read_bronze_table, read_table

def day_number(d) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.col(d) if isinstance(d, str) else d)


def user_days(viewing_logs: DataFrame) -> DataFrame:
    """Distinct (user_id, date) pairs with both present, dealt out by user.

    Most pairs occur once, so they are dealt out before repeats are removed: that takes little memory, and the
    many rows of a shared account are spread by day.
    """
    tasks = tasks_for(viewing_logs)
    days = viewing_logs.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select("user_id", "date")
    return days.repartition(tasks, "user_id", "date").distinct().repartition(tasks, "user_id")


def daily_active_viewers(viewing_logs: DataFrame) -> DataFrame:
    """DAU, WAU (7 days), MAU (30 days) and stickiness for every viewing day.

    A viewing day counts for the windows that end on it and on the days after it, until the viewer's next
    viewing day takes over or the window has passed. So each viewer's days are gone through once, and from then on
    only the number of viewers per day and length of that stretch is kept: at most 30 rows a day.
    """
    week, month = 7, 30
    d = F.col("d")
    following = F.lead("d").over(Window.partitionBy("user_id").orderBy("d"))
    stretch = F.coalesce(F.least(following - d, F.lit(month)), F.lit(month))
    stretches = user_days(viewing_logs).select("user_id", day_number("date").alias("d")).select(
        "d", stretch.alias("stretch")).groupBy("d", "stretch").agg(F.count(F.lit(1)).alias("n"))
    counted = stretches.select(d, "n", F.explode(F.sequence(F.lit(0), F.col("stretch") - 1)).alias("age"))
    out = counted.groupBy((d + F.col("age")).alias("d")).agg(
        F.sum(F.when(F.col("age") == 0, F.col("n"))).alias("dau"),
        F.sum(F.when(F.col("age") < week, F.col("n"))).alias("wau"),
        F.sum("n").alias("mau"),
    ).where(F.col("dau").isNotNull())
    return out.select(F.date_from_unix_date("d").alias("date"), "dau", "wau", "mau",
                      (F.col("dau") / F.col("mau")).alias("stickiness"))


def viewing_streaks(viewing_logs: DataFrame) -> DataFrame:
    """Each viewer's longest run of consecutive viewing days (earliest run on ties)."""
    days = user_days(viewing_logs).select("user_id", day_number("date").alias("d"))
    w = Window.partitionBy("user_id").orderBy("d")
    runs = days.withColumn("grp", F.col("d") - F.row_number().over(w)).groupBy("user_id", "grp").agg(
        F.min("d").alias("s"), F.max("d").alias("e"), F.count(F.lit(1)).alias("len"))
    best = runs.groupBy("user_id").agg(
        F.max_by(F.struct("s", "e", "len"), F.struct(F.col("len"), -F.col("s"))).alias("b"),
        F.sum("len").alias("active_days"),
    )
    return best.select(
        "user_id",
        F.col("b.len").cast("int").alias("longest_streak"),
        F.date_from_unix_date(F.col("b.s").cast("int")).alias("streak_start"),
        F.date_from_unix_date(F.col("b.e").cast("int")).alias("streak_end"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )


VIEW_COLUMNS = ["log_id", "user_id", "content_id", "genre", "watch_time_m", "date", "completion_flag", "received_at"]


def heavy_viewer_days(viewing_logs: DataFrame) -> DataFrame:
    """User-days with more than ten hours watched (exact repeated rows once)."""
    rows = viewing_logs.where(
        F.col("user_id").isNotNull() & F.col("date").isNotNull() & (F.col("watch_time_m") >= 0)
    ).select(*VIEW_COLUMNS).distinct()
    return rows.groupBy("user_id", "date").agg(
        F.sum("watch_time_m").cast("double").alias("minutes"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("content_id").alias("titles"),
    ).where(F.col("minutes") > 600)


def title_completion_rate(viewing_logs: DataFrame) -> DataFrame:
    """Completed and not-completed views per title from the free-text flag."""
    first = F.substring("completion_flag", 1, 1)
    done = first.isin("y", "Y")
    not_done = first.isin("n", "N")
    out = viewing_logs.where(F.col("content_id").isNotNull()).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(not_done, 1)).alias("not_completed"),
    )
    total = F.col("completed") + F.col("not_completed")
    return out.withColumn("completion_rate", F.when(total > 0, F.col("completed") / total))


def catalogue_genres(titles: DataFrame, keep_null: bool) -> DataFrame:
    """Distinct (content_id, trimmed lower-case genre) pairs of the catalogue."""
    g = titles.where(F.col("content_id").isNotNull()).select("content_id", norm_text("genre").alias("genre"))
    if not keep_null:
        g = g.where(F.col("genre").isNotNull())
    return g.distinct()


def top_titles_per_genre_month(viewing_logs: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with most distinct viewers per catalogue genre and month."""
    views = viewing_logs.where(
        F.col("user_id").isNotNull() & F.col("content_id").isNotNull() & F.col("date").isNotNull())
    per_title = views.groupBy("content_id", month_start("date").alias("month")).agg(
        F.count_distinct("user_id").alias("viewers"),
        F.coalesce(F.sum(F.when(F.col("watch_time_m") >= 0, F.col("watch_time_m"))), F.lit(0.0)).cast("double").alias("minutes"),
    )
    g = per_title.join(catalogue_genres(titles, keep_null=False), "content_id")
    w = Window.partitionBy("month", "genre").orderBy(F.desc("viewers"), F.desc("minutes"), F.asc("content_id"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "month", "genre", "rank", "content_id", "viewers", "minutes")


def genre_share_trend(viewing_logs: DataFrame) -> DataFrame:
    """Each logged genre's share of the month's minutes."""
    v = viewing_logs.where(F.col("date").isNotNull() & (F.col("watch_time_m") >= 0))
    m = v.groupBy(month_start("date").alias("month"), norm_text("genre").alias("genre")).agg(
        F.sum("watch_time_m").cast("double").alias("minutes"))
    total = F.sum("minutes").over(Window.partitionBy("month"))
    return m.withColumn("share", F.when(total != 0, F.col("minutes") / total))


def trending_titles(viewing_logs: DataFrame, min_views: int = 20, factor: float = 3.0) -> DataFrame:
    """Title-days whose views reach ``factor`` x the average of the previous seven days."""
    daily = viewing_logs.where(F.col("content_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "content_id", "date").agg(F.count(F.lit(1)).alias("views")).withColumn("d", day_number("date"))
    w = Window.partitionBy("content_id").orderBy("d").rangeBetween(-7, -1)
    with_base = daily.withColumn("baseline", F.coalesce(F.sum("views").over(w), F.lit(0)).cast("double") / 7.0)
    return with_base.where((F.col("views") >= min_views) & (F.col("views") >= factor * F.col("baseline"))).select(
        "date", "content_id", "views", "baseline",
        F.when(F.col("baseline") > 0, F.col("views") / F.col("baseline")).alias("ratio"),
    )


def unwatched_titles(titles: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """Catalogue titles no viewing log names."""
    watched = viewing_logs.where(F.col("content_id").isNotNull()).select("content_id").distinct()
    cat = titles.where(F.col("content_id").isNotNull()).groupBy("content_id").agg(
        F.max("content_type").alias("content_type"),
        F.max("release_date").alias("release_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    return cat.join(watched, "content_id", "left_anti")


def watch_time_percentiles_by_genre(viewing_logs: DataFrame, titles: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the mean, per catalogue genre.

    Values are first counted per (genre, value), so the ranking window sees one row per
    distinct minute value of a genre, however many views there are.
    """
    v = viewing_logs.where(F.col("watch_time_m") >= 0).select("content_id", "watch_time_m")
    j = v.join(catalogue_genres(titles, keep_null=True), "content_id")
    hist = j.groupBy("genre", F.col("watch_time_m").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("genre").orderBy("v")
    cum = hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.sum("c").over(Window.partitionBy("genre")))
    r50 = F.floor((F.col("n") * 1 + 1) / 2)
    r90 = F.floor((F.col("n") * 9 + 9) / 10)
    return cum.groupBy("genre").agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("cum") >= r50, F.col("v"))).cast("double").alias("p50"),
        F.min(F.when(F.col("cum") >= r90, F.col("v"))).cast("double").alias("p90"),
        (F.sum(F.col("v") * F.col("c")) / F.sum("c")).cast("double").alias("mean"),
    )


def genre_mismatch_report(viewing_logs: DataFrame, titles: DataFrame) -> DataFrame:
    """Views whose logged genre differs from the catalogue genre, per genre pair."""
    v = viewing_logs.where(F.col("content_id").isNotNull()).select(
        "content_id", norm_text("genre").alias("logged_genre"), "user_id").where(F.col("logged_genre").isNotNull())
    per = v.groupBy("content_id", "logged_genre", "user_id").agg(F.count(F.lit(1)).alias("c"))
    cat = titles.where(F.col("content_id").isNotNull()).select(
        "content_id", norm_text("genre").alias("catalogue_genre")).where(F.col("catalogue_genre").isNotNull())
    j = per.join(cat, "content_id").where(F.col("catalogue_genre") != F.col("logged_genre"))
    return j.groupBy("catalogue_genre", "logged_genre").agg(
        F.sum("c").cast("bigint").alias("n_views"),
        F.count_distinct("user_id").alias("n_users"),
    )


def signup_cohort_retention(users: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """Share of each signup-month cohort active in each later month."""
    cohorts = users.where(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull()).groupBy("user_id").agg(
        month_start(F.min("signup_date")).alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        viewing_logs.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .select("user_id", month_start("date").alias("m")).distinct()
        .join(cohorts, "user_id")
        .withColumn("month_offset", (F.months_between("m", "cohort")).cast("int"))
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort").select(
        "cohort", "month_offset", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention"),
    )


def device_mix(users: DataFrame) -> DataFrame:
    """Distribution of users' main devices within each country."""
    pairs = users.where(F.col("user_id").isNotNull()).select(
        "user_id", norm_upper("country").alias("country"), norm_text("device_type").alias("device")).distinct()
    per = pairs.groupBy("country", "device").agg(F.count(F.lit(1)).alias("users"))
    per_country = pairs.groupBy("country").agg(F.count_distinct("user_id").alias("_n"))
    return per.join(per_country, per.country.eqNullSafe(per_country.country)).select(
        per.country, "device", "users", (F.col("users") / F.col("_n")).cast("double").alias("share"))


def user_360(users: DataFrame, subscriptions: DataFrame, payments: DataFrame, viewing_logs: DataFrame) -> DataFrame:
    """One profile row per user id: accounts, subscriptions, payments and viewing.

    Each part is aggregated to one row per user before the parts are joined 1:1.
    """
    from reelstack.operators.revenue import PAYMENT_COLUMNS

    ids = users.where(F.col("user_id").isNotNull())
    profiles = ids.distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"))
    subs = subscriptions.where(F.col("user_id").isNotNull() & F.col("subscription_id").isNotNull())
    sub_stats = subs.groupBy("user_id").agg(
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.count_distinct(F.when(norm_text("status") == "active", F.col("subscription_id"))).alias("active"),
    )
    pairs = subs.select("subscription_id", F.col("user_id").alias("subscriber")).distinct()
    paid = (
        payments.where(norm_text("payment_status") == "paid").select(*PAYMENT_COLUMNS).distinct()
        .join(pairs, "subscription_id")
        .groupBy(F.col("subscriber").alias("user_id")).agg(F.sum("amount").alias("total_paid"))
    )
    views = viewing_logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.when(F.col("watch_time_m") >= 0, F.col("watch_time_m"))).alias("minutes"),
        F.max("date").alias("last_view"),
    )
    return (
        profiles.join(sub_stats, "user_id", "left").join(paid, "user_id", "left").join(views, "user_id", "left")
        .select(
            "user_id", "profiles",
            F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
            F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
            F.coalesce("total_paid", F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
            F.coalesce("minutes", F.lit(0.0)).cast("double").alias("minutes"),
            "last_view",
        )
    )


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_bronze_table(spark, folder, n) for n in names]


def daily_active_viewers_query(spark, folder):
    return daily_active_viewers(*_read(spark, folder, "viewing_logs"))


def viewing_streaks_query(spark, folder):
    return viewing_streaks(*_read(spark, folder, "viewing_logs"))


def heavy_viewer_days_query(spark, folder):
    return heavy_viewer_days(*_read(spark, folder, "viewing_logs"))


def title_completion_rate_query(spark, folder):
    return title_completion_rate(*_read(spark, folder, "viewing_logs"))


def top_titles_per_genre_month_query(spark, folder):
    return top_titles_per_genre_month(*_read(spark, folder, "viewing_logs", "titles"))


def genre_share_trend_query(spark, folder):
    return genre_share_trend(*_read(spark, folder, "viewing_logs"))


def trending_titles_query(spark, folder):
    return trending_titles(*_read(spark, folder, "viewing_logs"))


def unwatched_titles_query(spark, folder):
    return unwatched_titles(*_read(spark, folder, "titles", "viewing_logs"))


def watch_time_percentiles_by_genre_query(spark, folder):
    return watch_time_percentiles_by_genre(*_read(spark, folder, "viewing_logs", "titles"))


def genre_mismatch_report_query(spark, folder):
    return genre_mismatch_report(*_read(spark, folder, "viewing_logs", "titles"))


def signup_cohort_retention_query(spark, folder):
    return signup_cohort_retention(*_read(spark, folder, "users", "viewing_logs"))


def device_mix_query(spark, folder):
    return device_mix(*_read(spark, folder, "users"))


def user_360_query(spark, folder):
    return user_360(*_read(spark, folder, "users", "subscriptions", "payments", "viewing_logs"))


# Reference SQL (DuckDB): brute-force statements of the same definitions.
DAILY_ACTIVE_VIEWERS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, date FROM viewing_logs WHERE user_id IS NOT NULL AND date IS NOT NULL),
     d AS (SELECT DISTINCT date FROM ud)
SELECT d.date,
       COUNT(DISTINCT ud.user_id) FILTER (WHERE ud.date = d.date) AS dau,
       COUNT(DISTINCT ud.user_id) FILTER (WHERE ud.date > d.date - 7) AS wau,
       COUNT(DISTINCT ud.user_id) AS mau,
       CAST(COUNT(DISTINCT ud.user_id) FILTER (WHERE ud.date = d.date) AS DOUBLE) / COUNT(DISTINCT ud.user_id) AS stickiness
FROM d JOIN ud ON ud.date <= d.date AND ud.date > d.date - 30
GROUP BY d.date
"""

VIEWING_STREAKS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, date FROM viewing_logs WHERE user_id IS NOT NULL AND date IS NOT NULL),
     g AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS grp FROM ud),
     r AS (SELECT user_id, MIN(date) AS s, MAX(date) AS e, COUNT(*) AS len FROM g GROUP BY user_id, grp),
     b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS rn,
                  SUM(len) OVER (PARTITION BY user_id) AS active_days FROM r)
SELECT user_id, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end,
       CAST(active_days AS BIGINT) AS active_days FROM b WHERE rn = 1
"""

HEAVY_VIEWER_DAYS_SQL = """
SELECT user_id, date, CAST(SUM(watch_time_m) AS DOUBLE) AS minutes, COUNT(*) AS views, COUNT(DISTINCT content_id) AS titles
FROM (SELECT DISTINCT * FROM viewing_logs WHERE user_id IS NOT NULL AND date IS NOT NULL AND watch_time_m >= 0)
GROUP BY user_id, date HAVING SUM(watch_time_m) > 600
"""

TITLE_COMPLETION_RATE_SQL = """
WITH t AS (SELECT content_id, COUNT(*) AS views,
                  COUNT(*) FILTER (WHERE substr(completion_flag, 1, 1) IN ('y', 'Y')) AS completed,
                  COUNT(*) FILTER (WHERE substr(completion_flag, 1, 1) IN ('n', 'N')) AS not_completed
           FROM viewing_logs WHERE content_id IS NOT NULL GROUP BY content_id)
SELECT *, CASE WHEN completed + not_completed > 0 THEN CAST(completed AS DOUBLE) / (completed + not_completed) END AS completion_rate FROM t
"""

TOP_TITLES_PER_GENRE_MONTH_SQL = """
WITH g AS (SELECT DISTINCT content_id, lower(trim(genre)) AS genre FROM titles WHERE content_id IS NOT NULL AND genre IS NOT NULL),
     v AS (SELECT v.user_id, v.content_id, v.date, v.watch_time_m, g.genre FROM viewing_logs v JOIN g ON v.content_id = g.content_id
           WHERE v.user_id IS NOT NULL AND v.date IS NOT NULL),
     a AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, genre, content_id, COUNT(DISTINCT user_id) AS viewers,
                  CAST(COALESCE(SUM(watch_time_m) FILTER (WHERE watch_time_m >= 0), 0) AS DOUBLE) AS minutes
           FROM v GROUP BY 1, 2, 3),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month, genre ORDER BY viewers DESC, minutes DESC, content_id) AS INTEGER) AS rank FROM a)
SELECT month, genre, rank, content_id, viewers, minutes FROM r WHERE rank <= 10
"""

GENRE_SHARE_TREND_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, lower(trim(genre)) AS genre, CAST(SUM(watch_time_m) AS DOUBLE) AS minutes
           FROM viewing_logs WHERE date IS NOT NULL AND watch_time_m >= 0 GROUP BY 1, 2)
SELECT month, genre, minutes, CASE WHEN SUM(minutes) OVER (PARTITION BY month) <> 0
       THEN minutes / SUM(minutes) OVER (PARTITION BY month) END AS share FROM m
"""

TRENDING_TITLES_SQL = """
WITH d AS (SELECT content_id, date, COUNT(*) AS views FROM viewing_logs
           WHERE content_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT a.date, a.content_id, a.views,
                  CAST(COALESCE((SELECT SUM(p.views) FROM d p WHERE p.content_id = a.content_id
                                 AND p.date >= a.date - 7 AND p.date <= a.date - 1), 0) AS DOUBLE) / 7.0 AS baseline FROM d a)
SELECT date, content_id, views, baseline, CASE WHEN baseline > 0 THEN views / baseline END AS ratio
FROM b WHERE views >= 20 AND views >= 3 * baseline
"""

UNWATCHED_TITLES_SQL = """
SELECT content_id, MAX(content_type) AS content_type, MAX(release_date) AS release_date, COUNT(*) AS rows
FROM titles t WHERE content_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM viewing_logs v WHERE v.content_id = t.content_id)
GROUP BY content_id
"""

WATCH_TIME_PERCENTILES_BY_GENRE_SQL = """
WITH g AS (SELECT DISTINCT content_id, lower(trim(genre)) AS genre FROM titles WHERE content_id IS NOT NULL),
     v AS (SELECT g.genre, v.watch_time_m AS w FROM viewing_logs v JOIN g ON v.content_id = g.content_id WHERE v.watch_time_m >= 0),
     r AS (SELECT genre, w, row_number() OVER (PARTITION BY genre ORDER BY w) AS rn, COUNT(*) OVER (PARTITION BY genre) AS n FROM v)
SELECT genre, MAX(n) AS n,
       MIN(w) FILTER (WHERE rn >= (n + 1) // 2) AS p50,
       MIN(w) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90,
       AVG(w) AS mean
FROM r GROUP BY genre
"""

GENRE_MISMATCH_REPORT_SQL = """
SELECT lower(trim(t.genre)) AS catalogue_genre, lower(trim(v.genre)) AS logged_genre,
       COUNT(*) AS n_views, COUNT(DISTINCT v.user_id) AS n_users
FROM viewing_logs v JOIN titles t ON v.content_id = t.content_id
WHERE v.genre IS NOT NULL AND t.genre IS NOT NULL AND lower(trim(t.genre)) <> lower(trim(v.genre))
GROUP BY 1, 2
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT user_id, CAST(date_trunc('month', MIN(signup_date)) AS DATE) AS cohort FROM users
           WHERE user_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY user_id),
     s AS (SELECT cohort, COUNT(*) AS cohort_users FROM c GROUP BY cohort),
     a AS (SELECT DISTINCT v.user_id, c.cohort,
                  CAST((year(v.date) - year(c.cohort)) * 12 + month(v.date) - month(c.cohort) AS INTEGER) AS month_offset
           FROM viewing_logs v JOIN c ON v.user_id = c.user_id WHERE v.date IS NOT NULL)
SELECT a.cohort, a.month_offset, s.cohort_users, COUNT(*) AS active_users, CAST(COUNT(*) AS DOUBLE) / s.cohort_users AS retention
FROM a JOIN s ON a.cohort = s.cohort WHERE a.month_offset >= 0 GROUP BY a.cohort, a.month_offset, s.cohort_users
"""

DEVICE_MIX_SQL = """
WITH p AS (SELECT DISTINCT user_id, upper(trim(country)) AS country, lower(trim(device_type)) AS device FROM users WHERE user_id IS NOT NULL),
     c AS (SELECT country, COUNT(DISTINCT user_id) AS n FROM p GROUP BY country)
SELECT p.country, p.device, COUNT(*) AS users, CAST(COUNT(*) AS DOUBLE) / MAX(c.n) AS share
FROM p JOIN c ON p.country IS NOT DISTINCT FROM c.country GROUP BY p.country, p.device
"""

USER_360_SQL = """
WITH ids AS (SELECT user_id, COUNT(*) AS profiles FROM (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL) GROUP BY user_id),
     s AS (SELECT * FROM subscriptions WHERE user_id IS NOT NULL AND subscription_id IS NOT NULL),
     ss AS (SELECT user_id, COUNT(DISTINCT subscription_id) AS subscriptions,
                   COUNT(DISTINCT subscription_id) FILTER (WHERE lower(trim(status)) = 'active') AS active FROM s GROUP BY user_id),
     pp AS (SELECT sp.user_id, SUM(p.amount) AS total_paid
            FROM (SELECT DISTINCT * FROM payments WHERE lower(trim(payment_status)) = 'paid') p
            JOIN (SELECT DISTINCT subscription_id, user_id FROM s) sp ON p.subscription_id = sp.subscription_id GROUP BY sp.user_id),
     vv AS (SELECT user_id, COUNT(*) AS views, SUM(watch_time_m) FILTER (WHERE watch_time_m >= 0) AS minutes, MAX(date) AS last_view
            FROM viewing_logs WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT ids.user_id, ids.profiles, COALESCE(ss.subscriptions, 0) AS subscriptions, COALESCE(ss.active, 0) AS active,
       CAST(COALESCE(pp.total_paid, 0) AS DECIMAL(38,2)) AS total_paid, COALESCE(vv.views, 0) AS views,
       CAST(COALESCE(vv.minutes, 0) AS DOUBLE) AS minutes, vv.last_view
FROM ids LEFT JOIN ss ON ids.user_id = ss.user_id LEFT JOIN pp ON ids.user_id = pp.user_id LEFT JOIN vv ON ids.user_id = vv.user_id
"""


# ---------------------------------------------------------------------------------------
# Viewing by the country of the day


def country_viewing_as_of(viewing_logs: DataFrame, user_exports: DataFrame) -> DataFrame:
    """Monthly views, viewers and minutes per country, by where the account was on the day of viewing.

    Both sides are reduced to one row per account and day before they meet, so an account has at
    most as many rows in a window as there are days.
    """
    views = viewing_logs.where("user_id IS NOT NULL AND date IS NOT NULL")
    views = views.select([c for c in viewing_logs.columns if c != "received_at"]).distinct()
    minutes = F.when(F.col("watch_time_m").between(0, 1440), F.col("watch_time_m")).otherwise(0.0)
    days = views.groupBy("user_id", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("views"), F.sum(minutes).alias("minutes"))
    named = user_exports.where("user_id IS NOT NULL")
    country = norm_upper("country")
    moves = named.groupBy("user_id", F.col("export_date").alias("day")).agg(
        F.max_by(F.struct(country.alias("country")), "change_no").alias("last"),
        F.min(F.struct("change_no", country.alias("country"))).alias("first"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("views", "bigint"), ("minutes", "double"))]
    rows = moves.select("user_id", "day", "last", "first", *nothing).unionByName(days, allowMissingColumns=True)
    account = Window.partitionBy("user_id")
    # On a day with both, the export comes first.
    until = account.orderBy("day", F.col("views").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns({
        "then": F.last("last", ignorenulls=True).over(until),
        "earliest": F.min(F.when(F.col("first").isNotNull(), F.struct("day", "first"))).over(account),
    }).where("views IS NOT NULL")
    at = F.when(F.col("then").isNotNull(), F.col("then.country")).otherwise(F.col("earliest.first.country"))
    monthly = placed.groupBy(month_start("day").alias("month"), at.alias("country"), "user_id").agg(
        F.sum("views").alias("views"), F.sum("minutes").alias("minutes"))
    return monthly.groupBy("month", "country").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers"), F.sum("minutes").alias("minutes"))


def country_viewing_as_of_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_viewing_as_of(read_bronze_table(spark, folder, "viewing_logs"), read_table(spark, folder, "user_exports"))


COUNTRY_VIEWING_AS_OF_SQL = r"""
WITH v AS (SELECT DISTINCT log_id, user_id, content_id, genre, watch_time_m, date, completion_flag FROM viewing_logs
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
     d AS (SELECT DISTINCT user_id, date FROM v),
     e AS (SELECT user_id, export_date, change_no,
                  upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country FROM user_exports WHERE user_id IS NOT NULL),
     p AS (SELECT d.user_id, d.date, arg_max({'c': e.country}, (export_date, change_no)) FILTER (WHERE export_date <= date) AS held,
                  arg_min({'c': e.country}, (export_date, change_no)) AS earliest
           FROM d LEFT JOIN e ON e.user_id = d.user_id GROUP BY d.user_id, d.date)
SELECT date_trunc('month', date)::DATE AS month, CASE WHEN held IS NULL THEN earliest.c ELSE held.c END AS country,
       COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers,
       SUM(CASE WHEN watch_time_m BETWEEN 0 AND 1440 THEN watch_time_m ELSE 0 END) AS minutes
FROM v JOIN p USING (user_id, date) GROUP BY 1, 2
"""
