"""Test temporary Spark session config overrides."""

import pytest

from macropanel.session import SCAN_BYTES, MAX_PARTITION_BYTES_SETTING, small_scans
from tests.helpers import settings


@pytest.mark.parametrize(
    ("own", "expected"),
    [
        ("1g", SCAN_BYTES),
        ("128MB", SCAN_BYTES),
        ("64k", 65_536),
        ("900b", 900),
        ("900", 900),
    ],
)
def test_small_scans_caps_and_restores_max_partition_bytes(spark, own, expected):
    with settings(spark, {MAX_PARTITION_BYTES_SETTING: own}):
        with small_scans(spark):
            assert int(spark.conf.get(MAX_PARTITION_BYTES_SETTING)) == expected
        assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == own


def test_small_scans_restores_unset_config_after_failure(spark):
    with settings(spark, {MAX_PARTITION_BYTES_SETTING: "1g"}):
        spark.conf.unset(MAX_PARTITION_BYTES_SETTING)
        with pytest.raises(OSError, match="stopped by the test"), small_scans(spark):
            assert int(spark.conf.get(MAX_PARTITION_BYTES_SETTING)) == SCAN_BYTES
            raise OSError("stopped by the test")
        assert spark.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None
