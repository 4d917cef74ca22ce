"""Unusual names and texts that jobs must take as they are."""

import os

from pyspark.sql import functions as F

from fleetops.functions.decoders import parse_server_list
from fleetops.functions.tokens import json_object
from fleetops.operators.files import config_rewrite, repo_links
from fleetops.operators.storage import folder_prefix


def texts(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_claims_are_one_json_object(spark):
    got = texts(spark, '{"iss":"x"}', '{"iss":"x"} trailing', '{"a":1},{"b":2}', "[1]", ' {"a":1} ').select(
        json_object(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, False, True]


def test_yaml_nulls_and_integers():
    page = "Meta: ~\nServers:\n- Name: null\n  SSH: 1.10\n"
    assert '"servers": [{"name": "", "ssh": "1.10"}]' in parse_server_list(page)
    assert "not an integer" in parse_server_list('Meta: {SchemaVersion: "1"}')
    assert '"schema_version": 3' in parse_server_list("Meta: {SchemaVersion: 3}")


def test_links_lose_credentials_and_short_roots_pass(spark):
    # The user and token in this link are made up.
    rows = [("/srv", "docs/links.txt", False, b"https://u:tok@git.x/a/b/-/raw/main/f\n"), ("/srv", "kube/config", False, b"x")]
    entries = spark.createDataFrame(rows, "root string, parts string, is_dir boolean, content binary")
    assert "tok" not in str(repo_links(entries).drop("url").collect())
    assert config_rewrite(entries, [("literal", "x", "{host}y")]).first().text == "y"
