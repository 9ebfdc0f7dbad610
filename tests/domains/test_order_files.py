"""Tests for the store order file jobs. The orders and deliberately malformed lines are synthetic."""

import pytest

from tallymill.retail import order_book, order_files, order_intake
from tallymill.sources.files import SourceSpec, read_csv
from tallymill.sources.lines import BYTE_ORDER_MARK, LINE_SCHEMA
from tests.support import assert_rows, day, rows, values

HEADER = ",".join(order_files.ORDER_FIELD_TYPES)
LINES = [
    BYTE_ORDER_MARK + "ANY,HEADER",
    '4000000001,03/05/2025,c1,"Quill, Ada",Toys,Kite,Zed,2000000000,3,Card,Ely',
    "   ",
    "2,03/06/2024,c2,Bo,Food,Tea,Zed,4,-1,,Rye",
    "2,04/01/2025,c2,Bo,Food,Tea,Zed,5,2,Cash,Rye,gift wrap",
    "VOID,04/01/2025,c2,Bo,Food,Tea,Zed,free,2,Cash,Rye",
    "3,02/30/2025,c2,Bo,Food,Tea,Zed,1.50,2,Cash,Rye",
    '4,04/01/2025,c2,Bo,Food,Tea,Zed,"1,250",two,Cash,Rye',
    "5,04/01/2025,c2,Bo,Food,Tea,Zed,0,,Cash,Rye",
    HEADER,
    "END OF BATCH",
]


@pytest.fixture
def lines(frame):
    return frame(LINE_SCHEMA, *(("a.csv", *line) for line in enumerate(LINES, 1)))


@pytest.mark.usefixtures("either_ansi_mode")
def test_parses_all_lines_except_header_and_blanks(spark, lines):
    report_df = order_files.run(spark, lines)["orders"]
    assert rows(
        report_df, "line_no", "order_id", "order_month", "price", "total_amount"
    ) == [
        (2, 4_000_000_001, 3, 2_000_000_000, 6_000_000_000),
        (4, 2, 3, 4, -4),
        (5, 2, 4, 5, 10),
        (6, None, 4, None, None),
        (7, 3, None, None, None),
        (8, 4, 4, None, None),
        (9, 5, 4, 0, None),
        (10, None, None, None, None),
        (11, None, None, None, None),
    ]
    assert values(report_df, "customer_name")[0] == "Quill, Ada"


def test_directory_input_matches_dataframe_input(spark, lines, csv_file, tmp_path):
    csv_file("\n".join(LINES), "inbox/a.csv")
    from_files_df = order_files.run(spark, tmp_path / "inbox")["orders"]
    assert_rows(from_files_df, rows(order_files.run(spark, lines)["orders"]))


def test_prepare_orders_accepts_read_csv_output(spark, csv_file):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in order_files.ORDER_FIELD_TYPES.items()
    )
    orders_df = order_files.prepare_orders(
        read_csv(spark, csv_file(f"{HEADER}\n{LINES[3]}"), schema)
    )
    expected = (
        2,
        day("2024-03-06"),
        "Bo",
        "Food",
        "Tea",
        "Zed",
        4,
        -1,
        -4,
        None,
        "Rye",
    )
    assert rows(order_files.order_report(orders_df)) == [expected]


def test_summary_reports(spark, lines):
    reports = order_files.run(spark, lines.filter("line_no <= 6"))
    assert rows(reports["category_sales"]) == [("Toys", 6_000_000_000), ("Food", 6)]
    assert rows(reports["city_sales"]) == [("Rye", 2, 6), ("Ely", 1, 6_000_000_000)]
    assert_rows(reports["brand_orders"], [("Zed", 3)])
    expected_payments = [("Card", 1, 6_000_000_000), (None, 1, -4), ("Cash", 1, 10)]
    assert_rows(reports["payment_sales"], expected_payments)
    assert_rows(reports["monthly_orders"], [(3, 2), (4, 1)])
    assert_rows(
        reports["summaries"].filter("dimension = 'order_month' OR label IS NULL"),
        [
            ("order_month", "3", 2, 2, 5_999_999_996),
            ("order_month", "4", 1, 1, 10),
            ("payment_mode", None, 1, 1, -4),
        ],
    )


def test_intake_reports_first_rejection_reason_and_is_idempotent(
    spark, lines, tmp_path
):
    tables = {
        "orders_table": f"{tmp_path}/orders",
        "quarantine_table": f"{tmp_path}/quarantine",
    }
    reasons = [
        "cell_count",
        "order_id",
        "order_date",
        "unit_price",
        "quantity",
        "order_id",
    ]
    reasons.append("cell_count")
    expected_rejected = [
        ("a.csv", n, reason, LINES[n - 1]) for n, reason in enumerate(reasons, 5)
    ]
    for _ in range(2):
        reports = order_intake.run(spark, lines, **tables, batch_id="monday")
        accepted_df = reports["accepted"].select("line_no", "order_date")
        assert_rows(accepted_df, [(2, day("2025-03-05")), (4, day("2024-03-06"))])
        assert_rows(reports["rejected"], expected_rejected)


def test_intake_uses_source_date_format(spark, csv_file, tmp_path):
    csv_file(
        f"{HEADER}\n{LINES[3]}\n{LINES[3].replace('03/06/2024', '6.3.2024')}",
        "inbox/a.csv",
    )
    tables = {
        "orders_table": f"{tmp_path}/orders",
        "quarantine_table": f"{tmp_path}/quarantine",
    }
    source = SourceSpec(tmp_path / "inbox", date_layouts=["d.M.yyyy"])
    reports = order_intake.run(spark, source, **tables, batch_id="monday")
    assert rows(reports["accepted"], "line_no", "order_month", "order_day") == [
        (3, 3, 6)
    ]
    assert rows(reports["rejected"], "line_no", "reason") == [(2, "order_date")]


def test_order_book_keeps_latest_valid_record_per_order_id(spark, csv_file, tmp_path):
    original = LINES[3]
    updated = LINES[3].replace(",-1,", ",5,")
    stale = original.replace("2024", "2023")
    malformed = LINES[4]
    csv_file(
        "\n".join([HEADER, original, original, original, LINES[1]]),
        "inbox/east/orders.csv",
    )
    csv_file(
        "\n".join([original, "", updated, stale, malformed]), "inbox/west/orders.csv"
    )
    assert_rows(
        order_book.run(spark, tmp_path / "inbox")["orders"],
        [
            (2, day("2024-03-06"), 20, "west/orders.csv", 3, 5, 3),
            (
                4_000_000_001,
                day("2025-03-05"),
                6_000_000_000,
                "east/orders.csv",
                5,
                1,
                1,
            ),
        ],
    )
