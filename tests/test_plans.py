"""Plan shapes: built-in expressions only, one shuffle for ranking with the
group limit on both sides, pruned and pushed-down scans."""

import re

import pytest
from pyspark.sql import functions as F

from tierline.plans import queries as Q
from tierline.sinks import writes
from tierline.sinks.workspace import run_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE = [
    "stage_all_members", "member_quality_flags", "latest_valid_record", "rebuild_current_members",
    "load_redemption_fact", "enrich_redemptions", "check_orphan_redemptions", "miles_by_country_tier",
    "flatten_redemptions_variant", "file_quality_metrics", "approx_redeeming_members",
]


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(Q, name)(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_ranking_limits_groups_before_and_after_one_shuffle(spark, sf001):
    plan = plan_of(Q.latest_valid_record(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(member_id", plan)) == 1


def test_scans_read_only_needed_columns(spark, sf001):
    df = Q.members_by_country(spark, sf001)
    # The stored dimension is read for the key and country only.
    scan = [line for line in plan_of(df).splitlines() if "member_current.parquet" in line]
    assert scan and all("tier_code" not in s and "member_name" not in s for s in scan)


def test_country_filter_prunes_partitions(spark, sf001):
    out = f"{run_folder(spark, 'plan_test')}/by_country"
    writes.write_snapshot(spark.read.parquet(f"{sf001}/member_current.parquet"), out, "country")
    plan = plan_of(spark.read.parquet(out).where(F.col("country") == "IND"))
    assert "PartitionFilters: [isnotnull(country" in plan and "IND" in plan


def test_filters_reach_the_scan(spark, sf001):
    from tierline.plans.incremental import rows_of_files
    from tierline.plans.inputs import Inputs

    inp = Inputs(spark, sf001)
    files = inp.table("members_usa").select("source_file").distinct().orderBy("source_file").limit(2)
    plan = plan_of(rows_of_files(inp, "members_usa", files))
    assert re.search(r"PushedFilters: \[IsNotNull\(source_file\), GreaterThanOrEqual\(source_file,", plan)


def test_guarded_merge_reads_bucketed_state_without_shuffling_it(spark, sf001):
    from tierline.operators import dimension, quality
    from tierline.plans.inputs import Inputs
    from tierline.sinks.versioned import VersionedTable

    inp = Inputs(spark, sf001)
    state = VersionedTable(spark, f"{run_folder(spark, 'plan_bucket')}/dim_state", bucket_key="member_id")
    state.publish(dimension.state_from_current(inp.table("member_current")))
    cands = dimension.candidates_from_staged(quality.eligible(inp.staged(), inp.as_of))
    plan = plan_of(dimension.merge_guarded(state.read(), cands))
    scan_lines = [i for i, line in enumerate(plan.splitlines()) if "tierline_state.v_" in line]
    assert scan_lines
    lines = plan.splitlines()
    # The stored state's scan feeds the join directly: no exchange right above it.
    above = lines[scan_lines[0] - 1]
    assert "Exchange" not in above
    assert len(re.findall(r"Exchange hashpartitioning\(member_id", plan)) == 1


def test_enrichment_join_salts_the_pooled_account(spark, sf001):
    from tierline.operators.skew import hot_keys
    from tierline.plans.inputs import Inputs

    fact = Inputs(spark, sf001).fact()
    hot = hot_keys(fact, "member_id")
    assert "99000000001" in hot and len(hot) <= 200
    plan = plan_of(Q.enrich_redemptions(spark, sf001))
    assert re.search(r"Join \[member_id#\d+, _salt#\d+\]", plan)
