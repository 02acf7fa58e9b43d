"""Check the physical plans of operators that guarantee no Python UDFs and no shuffle."""

import re

import pytest

from gatecast.llm import queries


@pytest.mark.parametrize(
    ("report", "further"),
    [(queries.quality_rules, ",lang:string"), (queries.personal_data, "")],
)
def test_report_is_one_projection_over_a_pruned_scan(spark, small_dir, report, further):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert f"ReadSchema: struct<doc_id:bigint,text:string{further}>" in plan
