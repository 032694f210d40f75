"""Queries for trial ticket notifications and expiry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.times import utc_date
from ticketloom.jobs.trials import TrialDesk
from ticketloom.plans import trials
from ticketloom.plans.stays import status_changes
from ticketloom.queries import sql
from ticketloom.queries.demo import AS_OF
from ticketloom.session import new_scratch_path
from ticketloom.sources.tracker import Tracker

_AGE_SECONDS = f"({sql.NOW} // 1000000 - t.time // 1000000)"
_HAS_EMAIL = (
    "exists (from session_attribute u where u.sid = t.reporter and u.name = 'email')"
)
_HAS_PROJECT = (
    "exists (from ticket_custom v where v.ticket = t.id and v.name = 'requested_id')"
)
_NOTIFIABLE_TRIALS = f"""(
    select *, unnest([15, 25, 30]) as band, {_AGE_SECONDS} as age from ticket t
    where status = 'trial' and {_HAS_EMAIL} and {_HAS_PROJECT}
) t join templates on template = if(band = 30, 'ended', 'reminder')"""


def trial_notices(spark: SparkSession, source: str) -> DataFrame:
    """Run the notification job twice and return the outbox."""
    tracker = Tracker(spark, source)
    trial_job = TrialDesk(spark, new_scratch_path(spark, "trials"))
    for _ in range(2):
        trial_job.notify(tracker, AS_OF)
    return trial_job.outbox.read().select(*trials.NOTICE_COLUMNS)


NOTICES_SQL = f"""
select id, band, reporter, {sql.user_setting("email", "t.reporter")} as recipient, {sql.custom("requested_id")} as project,
       'desk@example.org' as sender, 'Support Team' as sender_name, 'desk@example.org' as reply_to,
       'desk@example.org' as bcc, 'Trial Project' as subject,
       replace(replace(body, '$ticketid$', id::text), '$projectname$', coalesce({sql.custom("requested_id")}, ''))
       as body
from {_NOTIFIABLE_TRIALS}
where age > band * 86400 and age < (band + 1) * 86400
"""


def trial_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickets after two notification and expiry runs, with the second reading the first run's output."""
    tracker = Tracker(spark, source)
    trial_job = TrialDesk(spark, new_scratch_path(spark, "trials"))
    for _ in range(2):
        trial_job.run(tracker, AS_OF, from_stored=True)
    expired_df = trial_job.changes.read().selectExpr("ticket as id", "true as expired")
    change_counts_df = (
        status_changes(trial_job.full_log(tracker))
        .groupBy(F.col("ticket").alias("id"))
        .count()
    )
    return (
        trial_job.tickets()
        .select(
            "id", "time", "changetime", "reporter", "status", "resolution", "summary"
        )
        .join(expired_df, "id", "left")
        .join(
            change_counts_df.withColumnRenamed("count", "status_changes"), "id", "left"
        )
        .fillna({"expired": False, "status_changes": 0})
    )


EXPIRED_TRIALS_SQL = f"""
select id, time, if(expired, {sql.NOW}, changetime) as changetime, reporter, if(expired, 'closed', status) as status,
       resolution, summary, expired,
       (select count(distinct c.time) from ticket_change c
        where c.ticket = t.id and c.field = 'status' and not (expired and c.time = {sql.NOW})) + expired::int
       as status_changes
from (select *, id in (select id from ({NOTICES_SQL}) where band = 30) as expired from ticket) t
"""


def trial_daily_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return the outbox after six days of daily notification and expiry runs, skipping the third day."""
    tracker = Tracker(spark, source)
    trial_job = TrialDesk(spark, new_scratch_path(spark, "trials"))
    for days_ago in (5, 4, 2, 1, 0):
        trial_job.run(tracker, AS_OF - timedelta(days=days_ago), from_stored=True)
    messages_df = trial_job.outbox.read().select(
        "id", "band", utc_date(F.unix_micros("issued_at")).alias("run_day")
    )
    return messages_df.join(
        trial_job.tickets().selectExpr("id", "status as final_status"), "id"
    )


DAILY_NOTICES_SQL = f"""
select id, band, {sql.day(sql.NOW)} - days_ago as run_day,
       if(max(band) over (partition by id) = 30, 'closed', 'trial') as final_status
from (select id, band, age, unnest([5, 4, 2, 1, 0]) as days_ago from {_NOTIFIABLE_TRIALS})
where age > (band + days_ago) * 86400 and age < (band + days_ago + 1) * 86400
"""


def overdue_trials(spark: SparkSession, source: str) -> DataFrame:
    """Return overdue trials that the expiry job will never close, with the likely cause."""
    return trials.missed_trials(Tracker(spark, source), AS_OF)


MISSED_TRIALS_SQL = f"""
select id, reporter, ({_AGE_SECONDS} // 86400)::int as age_days,
       case when not {_HAS_EMAIL} then 'no_email' when not {_HAS_PROJECT} then 'no_requested_id' else 'missed_run' end
       as cause
from ticket t
where status = 'trial' and age_days >= 31
"""


def trial_outcome_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Count trial outcomes in weekly cohorts by request date."""
    return trials.trial_outcomes(Tracker(spark, source))


TRIAL_OUTCOMES_SQL = """
with moves as (from ticket_change where field = 'status')
select date_trunc('week', make_timestamp(time))::date as week_start, count(*) as trials,
       count(*) filter (status = 'trial') as running, count(*) filter (status = 'converted') as converted,
       count(*) filter (status = 'closed' and logged) as closed_logged,
       count(*) filter (status = 'closed' and not logged) as closed_unlogged,
       count(*) filter (status is null or status not in ('trial', 'converted', 'closed')) as other
from (select *, exists (from moves m where m.ticket = t.id and newvalue = 'closed') as logged from ticket t
      where status = 'trial' or exists (from moves m where m.ticket = t.id and 'trial' in (oldvalue, newvalue)))
group by all
"""
