import os

import pytest

from churnlens import cli
from churnlens.plans import models
from churnlens.sources import storage

from tests.conftest import data_root


def test_build_train_score_from_the_command_line(spark, store):
    data = os.path.join(data_root(), "sf0.01")
    assert cli.main(["build", "--data", data, "-i", "2023-01-01", "-e", "2023-03-01",
                     "--save-table", "--save-file", "--store", store]) == 0
    panel = storage.read_panel_table(spark, storage.panel_table_path(store, "2023-01-01", "2023-03-01"))
    assert panel.count() > 0
    assert cli.main(["train", "-i", "2023-01-01", "-e", "2023-03-01", "--file-type", "csv",
                     "--store", store]) == 0
    assert os.path.isdir(models.model_path(store))
    assert cli.main(["score", "--data", data, "-d", "2023-04-01", "--export", "table", "--store", store]) == 0
    with pytest.raises(Exception):
        cli.main(["score", "--data", data, "-d", "2023-04-01", "--export", "table", "--store", store])
    scores = storage.read_parquet_table(spark, storage.score_table_path(store),
                                        spark.createDataFrame([], "seller_id long, churn_prob double").schema)
    assert scores.count() > 0


def test_missing_arguments_are_rejected():
    with pytest.raises(SystemExit):
        cli.main(["train", "-i", "2023-01-01", "-e", "2023-03-01"])
    with pytest.raises(SystemExit):
        cli.main(["build", "--data", "x"])
