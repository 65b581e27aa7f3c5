"""Pieces of the DuckDB statements that restate each operator in plain SQL.

The statements give each table's definition in plain SQL over the source
tables, without the pre-aggregation and join order the Spark
operators use, so tests can compare the two.
"""

from __future__ import annotations


def m_sql(t: str) -> str:
    """Calendar month index: 12 * (year - 2017) + month."""
    return f"CAST(12 * (year({t}) - 2017) + month({t}) AS INTEGER)"


def e_sql(s: str, t: str) -> str:
    """Whole months from s to t, less one when t's day of month is below s's."""
    return (f"CAST({m_sql(t)} - {m_sql(s)} - CASE WHEN day({t}) < day({s}) "
            f"THEN 1 ELSE 0 END AS INTEGER)")


def ratio_sql(num: str, den: str) -> str:
    """num / den as a double, NULL when den is 0 or either is NULL."""
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


LOOKUP_CTES = """
user_channels AS (
  SELECT u.id, p.channel_id, c.name
  FROM users u JOIN partner p ON u.partner_id = p.id JOIN channel c ON p.channel_id = c.id
),
program_lengths AS (
  SELECT program_id, max(sequence_index) AS maxseq FROM programseq GROUP BY program_id
),
program_starts AS (
  SELECT user_id, program_id, min(start_date) AS prog_start
  FROM experience GROUP BY user_id, program_id
)"""

ENGAGEMENT_CTES = "WITH" + LOOKUP_CTES + f""",
listen_rate AS (
  SELECT ca.user_id, ca.program_id, ca.content_id, ca.deploy_datetime,
         ca.listen_secs AS listen_secs_corrected, co.duration_secs
  FROM campaign ca JOIN content co ON ca.content_id = co.id
  WHERE ca.status IN ('completed', 'missed')
),
listening_fact AS (
  SELECT lr.user_id,
         max({e_sql('u.created_on', 'lr.deploy_datetime')}) AS usr_months_in,
         max({m_sql('ps.prog_start')}) AS progstartmonth_abs,
         {m_sql('lr.deploy_datetime')} AS deploymonth_abs,
         max({e_sql('ps.prog_start', 'lr.deploy_datetime')}) AS ab_months_in,
         lr.program_id,
         min(ps.prog_start) AS prog_start,
         max(CASE WHEN lr.listen_secs_corrected > lr.duration_secs THEN lr.duration_secs
                  ELSE lr.listen_secs_corrected END) AS listen_secs_capped,
         max(lr.duration_secs) AS duration_sec,
         lr.content_id,
         min(uc.channel_id) AS channel_id,
         max(pl.maxseq) AS maxseq
  FROM listen_rate lr
  JOIN program_starts ps ON ps.user_id = lr.user_id AND ps.program_id = lr.program_id
  JOIN program_lengths pl ON pl.program_id = lr.program_id
  JOIN user_channels uc ON uc.id = lr.user_id
  JOIN users u ON u.id = lr.user_id
  GROUP BY lr.user_id, lr.program_id, {m_sql('lr.deploy_datetime')}, lr.content_id
),
monthly_listening AS (
  SELECT user_id, deploymonth_abs, min(ab_months_in) AS ab_months_in,
         min(usr_months_in) AS usr_months_in, max(progstartmonth_abs) AS progstartmonth_abs,
         CAST(sum(duration_sec) AS BIGINT) AS duration_secs,
         CAST(sum(listen_secs_capped) AS BIGINT) AS listen_secs_capped, max(maxseq) AS maxseq
  FROM listening_fact GROUP BY user_id, deploymonth_abs
),
engagement_tiers AS (
  SELECT user_id, usr_months_in, deploymonth_abs, listen_secs_capped, duration_secs,
         {ratio_sql('listen_secs_capped', 'duration_secs')} AS consume_frac,
         CASE WHEN usr_months_in < 0 THEN 'NA'
              WHEN {ratio_sql('listen_secs_capped', 'duration_secs')} < 0.05 THEN '0-Very Low'
              WHEN {ratio_sql('listen_secs_capped', 'duration_secs')} < 0.25 THEN '1-Low'
              WHEN {ratio_sql('listen_secs_capped', 'duration_secs')} < 0.5 THEN '2-Medium'
              ELSE '3-High' END AS hml
  FROM monthly_listening
)
"""

LESSON_CTES = "WITH" + LOOKUP_CTES + f""",
completed_call_fact AS (
  SELECT ca.user_id, u.created_on, ca.deploy_datetime, ca.program_id, ps.prog_start,
         ca.listen_secs, uc.channel_id, sq.sequence_index, pl.maxseq
  FROM campaign ca
  JOIN users u ON u.id = ca.user_id
  JOIN program_starts ps ON ps.user_id = ca.user_id AND ps.program_id = ca.program_id
  JOIN user_channels uc ON uc.id = ca.user_id
  JOIN program_lengths pl ON pl.program_id = ca.program_id
  JOIN programseq sq ON sq.id = ca.programseq_id
  WHERE ca.status = 'completed'
),
call_fact_months AS (
  SELECT *, {m_sql('prog_start')} AS progstartmonth_abs,
         {m_sql('deploy_datetime')} AS deploymonth_abs,
         {e_sql('prog_start', 'deploy_datetime')} AS ab_months_in
  FROM completed_call_fact
),
program_month_totals AS (
  SELECT user_id, program_id, min(deploymonth_abs) AS deploymonth_abs, ab_months_in,
         max(progstartmonth_abs) AS progstartmonth_abs,
         CAST(sum(listen_secs) AS BIGINT) AS totalsec, max(maxseq) AS maxseq,
         CAST(count(*) AS BIGINT) AS nlessons
  FROM call_fact_months GROUP BY user_id, program_id, ab_months_in
),
cumulative_progress AS (
  SELECT *,
         CAST(sum(totalsec) OVER w AS BIGINT) AS cumsec,
         CAST(sum(nlessons) OVER w AS BIGINT) AS cumlesson
  FROM program_month_totals
  WINDOW w AS (PARTITION BY user_id, program_id ORDER BY deploymonth_abs ASC NULLS FIRST
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pace_tiers AS (
  SELECT user_id, program_id, ab_months_in, deploymonth_abs, cumlesson, cumsec,
         CASE WHEN ab_months_in <= 0 THEN 'NA'
              WHEN CAST(cumlesson AS DOUBLE) / ab_months_in < 5 THEN 'L'
              WHEN CAST(cumlesson AS DOUBLE) / ab_months_in > 10 THEN 'H'
              ELSE 'M' END AS hml
  FROM cumulative_progress WHERE ab_months_in IN (1, 3, 6)
),
all_call_fact AS (
  SELECT ca.user_id, u.created_on, ca.deploy_datetime, ca.status, ca.program_id, ps.prog_start,
         ca.listen_secs, uc.channel_id, pl.maxseq
  FROM campaign ca
  JOIN users u ON u.id = ca.user_id
  JOIN program_starts ps ON ps.user_id = ca.user_id AND ps.program_id = ca.program_id
  JOIN user_channels uc ON uc.id = ca.user_id
  JOIN program_lengths pl ON pl.program_id = ca.program_id
)
"""
