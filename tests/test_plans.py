"""Plan shapes that matter at scale."""

from decanter.plans import service


def _executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_scoring_shuffles_records_once(spark, small):
    plan = _executed(service.score_asof(spark, small)).split("\n")
    top = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line)
    assert "BuildRight" in plan[top]
    indent = plan[top].index("BroadcastHashJoin")
    # the record (streamed) side of the as-of join ends where its broadcast side begins
    right = next(i for i in range(top + 1, len(plan))
                 if "BroadcastExchange" in plan[i] and plan[i].index("+-") <= indent + 3)
    exchanges = [line.strip() for line in plan[top + 1:right] if "Exchange" in line]
    hashed = [e for e in exchanges if "hashpartitioning" in e]
    assert len(hashed) == 1 and "ts#" in hashed[0] and "data_type#" in hashed[0]
    assert all("hashpartitioning" in e or "RoundRobinPartitioning" in e for e in exchanges)
    joined = "\n".join(plan)
    assert "SortMergeJoin" not in joined and "CartesianProduct" not in joined


def test_current_model_join_broadcasts_the_registry(spark, small):
    plan = _executed(service.score_by_model(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, small):
    from decanter.plans import reports
    plan = reports.partition_offsets(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "value:binary" not in plan and "key:binary" not in plan


def test_shadow_scores_do_not_shuffle_records_by_key(spark, small):
    plan = _executed(service.shadow_scores(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_landed_lines_are_not_shuffled(spark, small):
    plan = _executed(service.score_landed_lines(spark, small))
    to_the_lines = plan[:plan.index("record_lines.parquet")]
    assert "Join" in to_the_lines and "hashpartitioning" not in to_the_lines


def test_live_and_replayed_models_are_found_in_one_pass(spark, small):
    plan = _executed(service.live_vs_replay_diff(spark, small))
    final = plan[:plan.find("Initial Plan")] if "Initial Plan" in plan else plan
    assert final.count("_decode_record_batches") <= 1
