from contextlib import ExitStack

from halfstar.llm.tasks import SHUFFLE_CLEANUP_SETTING, shuffle_cleanup


def test_restores_shuffle_cleanup_setting_after_overlapping_jobs(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(shuffle_cleanup(session))
        second_job.enter_context(shuffle_cleanup(session))
        first_job.close()
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
