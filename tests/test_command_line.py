"""Steps of the command line that start from saved output."""

import os
import tempfile

import pytest

from returnrisk.__main__ import main
from returnrisk.sources import storage


@pytest.fixture
def folder(spark, data_root):
    spark.conf.set(storage.OUTPUT_SETTING, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield os.path.join(data_root, "sf0.001")
    spark.conf.unset(storage.OUTPUT_SETTING)


def test_training_and_refresh_stop_without_a_saved_table(folder, capsys):
    assert main([folder, "--step", "train", "--no-cv"]) == 2
    assert main([folder, "--step", "refresh", "--file", f"{folder}/transactions.parquet"]) == 2
    assert capsys.readouterr().err.count("no saved feature table model_data_new") == 2


def test_a_delivery_without_news_changes_nothing(folder, capsys):
    assert main([folder, "--step", "features"]) == 0
    assert main([folder, "--step", "refresh", "--file", f"{folder}/transactions.parquet"]) == 0
    assert "changed features: 0" in capsys.readouterr().out


@pytest.mark.parametrize("step", ["refresh", "score"])
def test_steps_on_files_need_one(folder, step):
    with pytest.raises(SystemExit):
        main([folder, "--step", step])
