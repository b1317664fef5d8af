"""Physical plans: pushdown, pruning, no Python on the flagship path, no cartesian products."""

from dialsense import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_on_the_jvm(spark, data_dir):
    plan = _plan(jobs.classify_all_numbers(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_lookup_reads_one_shard(spark, data_dir):
    plan = _plan(jobs.lookup_number(spark, f"{data_dir}/sf0.01"))
    assert "PartitionFilters: [isnotnull(shard" in plan and "= 78005)" in plan
    assert "EqualTo(number,78005550123)" in plan


def test_requested_contacts_prune_shards(spark, data_dir):
    plan = _plan(jobs.requested_contacts(spark, f"{data_dir}/sf0.01"))
    assert "PartitionFilters: [shard#" in plan and " INSET " in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.run_counts(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<id:bigint,count:int,phone_number:bigint>" in plan
    plan = _plan(jobs.route_models(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<sample_id:bigint,lang:string>" in plan


def test_tie_reports_read_the_contacts_once(spark, data_dir):
    for job in (jobs.tie_verdicts, jobs.verdict_class_report, jobs.classify_all_numbers):
        assert _plan(job(spark, f"{data_dir}/sf0.01")).count("contact_entries.parquet") == 1


def test_attached_labels_read_the_contacts_once(spark, data_dir):
    assert _plan(jobs.attach_labels(spark, f"{data_dir}/sf0.01")).count("contact_entries.parquet") == 1


def test_compared_taggers_share_one_pass_over_the_contacts(spark, data_dir):
    assert _plan(jobs.tagger_agreement(spark, f"{data_dir}/sf0.001")).count("contact_entries.parquet") == 0
