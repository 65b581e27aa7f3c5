"""Keys that lead nowhere: every reference between the source tables, checked before a refresh.

The facts join their tables by inner joins, which drop rows with missing or unknown keys
without a word.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Referring table and column, and the table whose id it refers to.
REFERENCES = (
    ("partner", "channel_id", "channel"),
    ("users", "partner_id", "partner"),
    ("experience", "user_id", "users"),
    ("campaign", "user_id", "users"),
    ("planned_call", "user_id", "users"),
    ("campaign", "experience_id", "experience"),
    ("campaign", "programseq_id", "programseq"),
    ("planned_call", "programseq_id", "programseq"),
    ("campaign", "content_id", "content"),
    ("listen_correction", "call_id", "campaign"),
)


def source_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, rows with an unknown key and number of unknown keys, for each reference.

    Each table is read once for all its references.  Its keys are counted before they are
    shuffled, so the one join that looks them up moves keys, not rows, and a key that very
    many rows share counts as one.
    """
    keys = []
    for table in dict.fromkeys(referring for referring, _, _ in REFERENCES):
        own = [F.struct(F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target"), F.col(column).alias("key"))
               for referring, column, target in REFERENCES if referring == table]
        keys.append(tables[table].select(F.inline(F.array(*own))))
    counted = reduce(DataFrame.unionByName, keys).groupBy("reference", "target", "key").agg(F.count(F.lit(1)).alias("n"))
    known = reduce(DataFrame.unionByName, [tables[t].select(F.lit(t).alias("target"), F.col("id").alias("key"))
                                           for t in sorted({target for _, _, target in REFERENCES})]).distinct()
    found = counted.join(known.withColumn("known", F.lit(True)), ["target", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    sums = found.groupBy("reference").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
    every = counted.sparkSession.createDataFrame([(f"{table}.{column}",) for table, column, _ in REFERENCES], "reference string")
    return every.join(sums, "reference", "left").fillna(0)


SOURCE_KEY_AUDIT_SQL = "\nUNION ALL ".join(f"""
SELECT '{table}.{column}' AS reference, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER ({column} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER ({column} NOT IN (SELECT id FROM {target})) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT id FROM {target})) AS BIGINT) AS orphan_keys
FROM {table}""" for table, column, target in REFERENCES)
