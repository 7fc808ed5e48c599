"""Test temporary defaults for Spark session configuration."""

from contextlib import ExitStack

from cellmill.workspace import run_concurrently, with_default_setting

SETTING = "spark.cellmill.example"


def test_default_setting_persists_until_last_context_exits(spark):
    first_stack = ExitStack()
    second_stack = ExitStack()
    first_stack.enter_context(with_default_setting(spark, SETTING, "lent"))
    run_concurrently(
        spark,
        lambda: second_stack.enter_context(
            with_default_setting(spark, SETTING, "lent")
        ),
    )
    first_stack.close()
    assert spark.conf.get(SETTING) == "lent"
    second_stack.close()
    assert spark.conf.get(SETTING, None) is None


def test_default_setting_does_not_override_existing_session_value(spark):
    session = spark.newSession()
    session.conf.set(SETTING, "own")
    with with_default_setting(session, SETTING, "lent"):
        assert session.conf.get(SETTING) == "own"
    assert session.conf.get(SETTING) == "own"
