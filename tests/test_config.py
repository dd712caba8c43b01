import os

import pytest

from spendlens import config


def folders(spark):
    root = f"{config.work_dir(spark)}/materialized"
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_stored_tables_are_removed_on_request(spark):
    before = folders(spark)
    first, second = (config.materialize(spark.range(n), "numbers") for n in (3, 4))
    assert second.count() == 4 and len(folders(spark) - before) == 2
    config.discard(first)
    assert len(folders(spark) - before) == 1 and second.count() == 4
    with pytest.raises(KeyError):  # a table that was not stored by materialize
        config.discard(spark.range(3))
    config.discard(second)
    assert folders(spark) == before


def test_everything_a_process_stored_can_be_removed(spark, monkeypatch):
    monkeypatch.setattr(config, "_folders", {})  # leave other tests' tables alone
    before = folders(spark)
    for n in (3, 4):
        config.materialize(spark.range(n), "numbers")
    config.discard_all()
    assert folders(spark) == before
