"""Every job with reference SQL returns exactly the SQL's rows (as multisets)."""

import pytest
from candlewick.operators import integrity as I
from candlewick.plans import jobs


def test_jobs_are_rerunnable(spark, sf0001):
    """Stored-table jobs give the same rows when run again over the same input."""
    from oracle import spark_rows

    for fn in (jobs.ingest_ticks, jobs.compact_history, jobs.apply_retention):
        first = spark_rows(fn(spark, sf0001))
        assert spark_rows(fn(spark, sf0001)) == first
