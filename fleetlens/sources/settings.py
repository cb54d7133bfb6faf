"""Temporarily override tuning settings that Spark only supports at the session level."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
# The original value and reference count of each currently overridden setting.
_active_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}


@contextmanager
def changed_setting(
    spark: SparkSession, setting: str, change: Callable[[str], int]
) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the first applies the change and the last reverts it."""
    key = spark, setting
    with _lock:
        original_value, ref_count = _active_overrides.get(
            key, (spark.conf.get(setting), 0)
        )
        if not ref_count:
            spark.conf.set(setting, change(original_value))
        _active_overrides[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _lock:
            original_value, ref_count = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = original_value, ref_count - 1
            else:
                spark.conf.set(setting, original_value)
