"""Test sort order, parameters and predicate pushdown in the glucose reports."""

import re

from stewardry.plans.glucose import patients
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.folders import read_rows


def sort_nulls_last(values: list) -> list:
    return sorted(value for value in values if value is not None) + [
        None
    ] * values.count(None)


def test_reports_follow_documented_sort_order(spark, odd_dir):
    max_values = [
        row.max_glucose
        for row in collect_rows(patients.patient_glucose_stats(spark, odd_dir))
    ]
    avg_values = [
        row.avg_glucose
        for row in collect_rows(patients.gender_glucose_stats(spark, odd_dir))
    ]
    assert None in max_values and max_values[::-1] == sort_nulls_last(max_values)
    assert None in avg_values and avg_values == sort_nulls_last(avg_values)


def test_food_log_is_filtered_by_patient_and_sorted_by_time(spark, odd_dir):
    food_log = collect_rows(patients.patient_food_log(spark, odd_dir, patient=2))
    assert_same_rows(
        food_log, [row for row in read_rows(odd_dir, "foodlog") if row.patientid == 2]
    )
    times = [row.timeof for row in food_log]
    assert times == sort_nulls_last(times)


def test_patient_and_date_filters_are_pushed_down(spark, odd_dir):
    assert re.search(
        r"PushedFilters: .*EqualTo\(patientid,1\)",
        get_physical_plan(patients.patient_food_log(spark, odd_dir)),
    )
    rank_plan = get_physical_plan(patients.glucose_rank_by_gender(spark, odd_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timeof.*LessThan\(timeof", rank_plan
    )
