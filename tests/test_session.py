from tests.support.spark import override_conf
from touchline.session import (
    BATCH_BYTES_SETTING,
    SESSION_SETTINGS,
    disable_arrow_byte_limit,
)


def test_arrow_byte_limit_stays_disabled_until_outermost_context_exits(spark):
    with override_conf(spark, {BATCH_BYTES_SETTING: "2m"}):
        spark.conf.unset(BATCH_BYTES_SETTING)
        with disable_arrow_byte_limit(spark):
            with disable_arrow_byte_limit(spark):
                pass
            assert (
                spark.conf.get(BATCH_BYTES_SETTING)
                == SESSION_SETTINGS[BATCH_BYTES_SETTING]
            )
        assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_explicit_arrow_byte_limit_is_not_overridden(spark):
    with override_conf(spark, {BATCH_BYTES_SETTING: "2m"}), disable_arrow_byte_limit(
        spark
    ):
        assert spark.conf.get(BATCH_BYTES_SETTING) == "2m"
