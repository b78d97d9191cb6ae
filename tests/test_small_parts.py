"""Large tables are read and shuffled in small parts, so that sorts and sums fit in memory."""

from golden import master_df, raw_df
from odflow.plans import forecast
from odflow.session import SMALL_PARTS, small_parts


def _settings(spark) -> dict:
    return {name: spark.conf.get(name, None) for name in SMALL_PARTS}


def test_small_parts_end_with_the_last_step(spark):
    own = _settings(spark)
    with small_parts(spark):
        with small_parts(spark):
            assert _settings(spark) == SMALL_PARTS
        assert _settings(spark) == SMALL_PARTS
    assert _settings(spark) == own
    name = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(name, "1m")
    try:
        with small_parts(spark):
            assert spark.conf.get(name) == "1m"
        assert spark.conf.get(name) == "1m"
    finally:
        spark.conf.unset(name)
