"""Compare the repair plan with a reference greedy search that evaluates every fault at each step."""

from collections import defaultdict

import pytest

from feedgate import orders
from feedgate.plans import feeds, triage
from tests.helpers import collect_rows


def brute_force_plan(rows, rule_names):
    fault_sets_by_order = defaultdict(list)
    for order_id, sender, reasons in rows:
        fault_sets_by_order[order_id].append(
            {(sender, rule) for rule in reasons.split(",") if rule}
        )
    blocked = [
        fault_sets
        for order_id, fault_sets in fault_sets_by_order.items()
        if order_id is not None and all(fault_sets)
    ]
    all_faults = {
        fault for fault_sets in blocked for faults in fault_sets for fault in faults
    }
    repaired, plan = set(), []
    while all_faults - repaired:
        candidates = sorted(
            all_faults - repaired,
            key=lambda fault: (fault[0], rule_names.index(fault[1])),
        )
        still_blocked = {
            fault: [
                fault_sets
                for fault_sets in blocked
                if all(faults - repaired - {fault} for faults in fault_sets)
            ]
            for fault in candidates
        }
        best = min(candidates, key=lambda fault: len(still_blocked[fault]))
        plan.append(
            (
                len(plan) + 1,
                *best,
                len(blocked) - len(still_blocked[best]),
                len(still_blocked[best]),
            )
        )
        repaired, blocked = repaired | {best}, still_blocked[best]
    return plan


@pytest.mark.parametrize("data", ["hostile_dir", "empty_dir", "sample_dir"])
def test_repair_plan_matches_greedy_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_rows(
        orders.checked(feeds.landed(spark, data_dir)), "order_id", "sender", "reasons"
    )
    expected = brute_force_plan(rows, [rule.name for rule in orders.standard_rules()])
    assert collect_rows(triage.plan_rule_repairs(spark, data_dir)) == expected
