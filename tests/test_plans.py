"""Physical-plan properties the jobs rely on at scale."""

from recordline.plans import analysis


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_counts_prune_push_down_and_combine_map_side(spark, sf001):
    plan = _plan(analysis.count_by_zone(spark, sf001))
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "partial_count" in plan
    assert plan.count("from_json") == 1


def test_top_keys_limit_before_shuffle(spark, sf001):
    plan = _plan(analysis.top_keys_by_topic(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_parse_not_copied_into_filters(spark, sf001):
    from recordline.operators import quality as Q
    from recordline.sources.messages import message_log

    plan = _plan(Q.rule_breaking_messages(message_log(spark, sf001)))
    assert plan.count("from_json") == 1


def test_late_messages_use_no_nested_loop_join(spark, sf001):
    from recordline.operators import quality as Q
    from recordline.sources.messages import message_log

    plan = _plan(Q.out_of_order_messages(message_log(spark, sf001)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_person_winner_is_an_aggregate_not_a_window(spark, sf001):
    from recordline.operators import positions as Pos
    from recordline.sources.messages import message_log

    plan = _plan(Pos.latest_record_per_person(message_log(spark, sf001)))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_payloads_stay_out_of_sorts_and_unused_columns_out_of_scans(spark, sf001):
    from recordline.operators import aggregates as A
    from recordline.operators import decode as D
    from recordline.operators import positions as Pos
    from recordline.sources.messages import message_log

    log = message_log(spark, sf001, decoding=False)
    assert "SortAggregate" not in _plan(A.partition_progress(log))
    shuffled = [line for line in _plan(Pos.producer_retry_duplicates(log)).splitlines() if "hashpartitioning" in line]
    assert shuffled and all("digest" in line and "value" not in line for line in shuffled)
    assert "timestamp" not in _plan(D.fill_absent_fields(log)).split("ReadSchema")[1]
