"""hearken: engagement analytics for phone-delivered audio lessons, on Spark.

The package turns the call log of a lesson-by-phone programme (users,
partners, channels, programs, lesson slots, episodes, enrolments and calls)
into a reporting warehouse: lookup tables, an engagement fact, monthly
listening totals, High/Medium/Low tiers, lesson-pace tiers and cohort
reports.  Every step is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes filters down.

Sub-packages:

* ``functions``  -- column expressions (month indexes, caps, tiers).
* ``sources``    -- declared schemas, source readers, the warehouse store,
  JDBC helpers.
* ``operators``  -- table operators (lookups, facts, aggregates, reports,
  data-quality checks, keyed merges, models).
* ``plans``      -- jobs that read sources, run operators and write tables.
* ``streaming``  -- Structured Streaming versions of the call-log jobs.
"""

__version__ = "0.1.0"
