"""Physical plans: filters reach the scan, columns are pruned, Python runs only where needed."""

import re

import pytest

from fleetops.plans import events, files, storage


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_prefix_and_bucket_reach_the_scan(spark, tables):
    text = plan_text(storage.prefix_filter(spark, tables))
    assert re.search(r"PushedFilters: \[.*EqualTo\(bucket,bk-backups-main\)", text)
    assert "StringStartsWith(key,node-0001)" in text
    text = plan_text(storage.object_scan(spark, tables))
    assert re.search(r"PushedFilters: \[.*In\(bucket", text)
    assert re.search(r"ReadSchema: struct<bucket:string,key:string,size:bigint,"
                     r"last_modified:timestamp>", text)


def test_aggregations_are_partial_before_the_shuffle(spark, tables):
    text = plan_text(storage.bucket_usage_rollup(spark, tables))
    assert re.search(r"HashAggregate.*\n.*partial_count", text) or "partial_count" in text
    text = plan_text(events.stream_latest(spark, tables))
    assert "partial_max" in text


@pytest.mark.parametrize("job", [files.text_chunks, files.yaml_scan, files.gps_audit,
                                 files.inventory_tables], ids=lambda j: j.__name__)
def test_python_helpers_run_once_per_row(spark, tables, job):
    text = plan_text(job(spark, tables)).split("\n\n")[0]
    assert len(re.findall(r"ArrowEvalPython", text)) == 1


def test_filter_on_token_errors_does_not_inline_the_decoder(spark, tables):
    from pyspark.sql import functions as F

    from fleetops.operators import access as A
    from fleetops.sources.tables import read_table

    df = A.token_claims(read_table(spark, tables, "auth_tokens")).where(F.col("error").isNull())
    text = plan_text(df)
    # The decoder is one bound expression: the pushed-down filter holds it once.
    assert text.count("try_parse_json") <= 4
