"""Tests for stored quality results and audited publishing. Check metrics are tested separately against SQL."""

from datetime import date

from terrace.quality.publishing import AuditedTable, audit_course_ids
from terrace.quality.rules import Rule, record_rule_results
from terrace.tables.table import Table
from tests.support import assert_rows, make_df, utc

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)


def test_rerun_overwrites_results_only_for_its_dates(spark, lake):
    results_table = Table(spark, f"{lake}/results")

    def run_check(rule, *rows):
        landed_rows = [(age, utc(day)) for age, day in rows]
        raw_df = make_df(spark, landed_rows, "age string, landed_at timestamp")
        record_rule_results(results_table, raw_df, [rule], {"age": "int"})

    run_check(
        Rule("minor", "age < 18"),
        ("7", "2025-05-01"),
        ("x", "2025-05-01"),
        ("7", "2025-05-02"),
    )
    run_check(Rule("blank", "raw.age IS NULL"), ("", "2025-05-02"))
    assert_rows(
        results_table.read(), [(MAY_1, "minor", 2, 1, 0.5), (MAY_2, "blank", 1, 1, 1.0)]
    )


def test_publishes_only_days_that_pass_audit(spark, lake):
    counts_table = AuditedTable(
        Table(spark, f"{lake}/counts"), "view_date", audit_course_ids
    )

    def submit(*rows):
        counts_table.submit(
            make_df(
                spark, list(rows), "view_date date, course_id int, views_count bigint"
            )
        )

    rows_at_threshold = [(MAY_1, 1, 95), (MAY_1, None, 5)]
    submit(*rows_at_threshold, (MAY_2, 1, 94), (MAY_2, None, 5))
    assert_rows(counts_table.published.read(), rows_at_threshold)
    assert counts_table.staging.read().count() == 4

    corrected_row = (MAY_2, 1, 99)
    invalid_row = (MAY_1, None, 100)
    submit(corrected_row, invalid_row)
    assert_rows(counts_table.published.read(), [*rows_at_threshold, corrected_row])
    assert_rows(counts_table.staging.read(), [corrected_row, invalid_row])
    assert_rows(
        counts_table.report().select("view_date", "passed"),
        [(MAY_1, False), (MAY_2, True)],
    )
