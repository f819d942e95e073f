"""Tests for the CLI, settings files and shared folder resolution."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from stockplan.session import get_shared_folder
from stockplan.settings import Settings, SiteRules, SkuRules
from stockplan.sinks.table import Table

SETTINGS_TOML = """
as_of = 2021-11-20
horizon = 3
[sku_rules]
prefixes = ["B-", "A-"]
[site_rules.codes]
"法国" = "fr"
"德国" = "de"
"""


def test_settings_file_preserves_rule_order():
    settings = Settings.from_toml(SETTINGS_TOML)
    assert settings.months == [date(2021, 11, 1), date(2021, 12, 1), date(2022, 1, 1)]
    assert settings.sku_rules == SkuRules(prefixes=("B-", "A-"))
    assert settings.site_rules == SiteRules((("法国", "fr"), ("德国", "de")))


def test_shared_folder_is_read_from_session_config(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
