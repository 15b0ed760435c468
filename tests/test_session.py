"""Session settings bound what one task reads."""

from candlewick.plans.session import SPLIT_CONF, TASK_BYTES, prepare


def test_tasks_read_at_most_the_limit_and_less_if_the_session_says_so(spark):
    before = spark.conf.get(SPLIT_CONF)
    try:
        for given, want in (("128MB", TASK_BYTES), ("1g", TASK_BYTES), ("5m", 5 << 20), ("4096", 4096)):
            spark.conf.set(SPLIT_CONF, given)
            prepare(spark)
            assert int(spark.conf.get(SPLIT_CONF).removesuffix("b")) == want
    finally:
        spark.conf.set(SPLIT_CONF, before)
