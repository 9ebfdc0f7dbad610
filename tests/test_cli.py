"""Tests for the command-line interface. All test data is synthetic."""

import pytest

from tallymill import cli
from tallymill.jobs import JOBS
from tallymill.sources.files import read_source
from tallymill.streaming.latest_vitals import vitals_table
from tests.support import rows, utc, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Prevent the CLI from reconfiguring the shared test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_writes_selected_reports_with_given_parameters(
    spark, csv_file, tmp_path, capsys
):
    orders = csv_file(
        "header\nt1,2025-03-05,ann,,,,,2,5.0,0.5\nt2,2025-04-05,bob,,,,,1,9.0,0\n"
    )
    output = tmp_path / "out"
    cli.main(
        [
            "commerce",
            "--orders",
            orders,
            "--top-n",
            "1",
            "--end",
            "2025-03-31",
            "--format",
            "csv",
        ]
        + ["--output", str(output), "--reports", "top_customers", "date_range_orders"]
    )
    top_customers_path, date_range_path = capsys.readouterr().out.split()
    assert rows(read_source(spark, top_customers_path)) == [("bob", 9.0)]
    assert values(read_source(spark, date_range_path), "txn_id") == ["t1"]
    assert len(list(output.iterdir())) == 2


def test_parses_mapping_option_from_key_value_pairs(spark, csv_file, tmp_path):
    profiles = csv_file("header\n1,Ada,Quill,,X1\n")
    usage = csv_file("header\n", "usage.csv")
    cli.main(
        [
            "subscribers",
            "--profiles",
            profiles,
            "--usage",
            usage,
            "--plans",
            "X1=Trial",
            "X2=Full",
        ]
        + ["--output", str(tmp_path), "--reports", "profiles"]
    )
    assert values(read_source(spark, tmp_path / "profiles"), "plan_name") == ["Trial"]


def test_job_with_target_table_does_not_require_output(spark, csv_file, tmp_path):
    csv_file("header\no1,p1,2025-03-01 10:00:00,190,70,ONLINE\n", "inbox/readings.csv")
    source = str(tmp_path / "inbox")
    table = str(tmp_path / "vitals")
    cli.main(
        [
            "stream-vitals",
            "--readings",
            source,
            "--landing-format",
            "csv",
            "--table",
            table,
        ]
    )
    assert values(vitals_table(spark, table).read(), "alert_level") == ["Critical"]


def test_custom_timestamp_formats_are_parsed_only_when_specified(
    spark, csv_file, tmp_path
):
    trips = csv_file("""
        trip_id,partner,dispatch_ts,promised_ts,actual_ts,distance_km,fare_amount,status
        t1,Swift,,2025-03-01T10:00:00.5,01/03/2025 12:00,1,1,Completed
        """)
    format_args = [
        "--time-layouts",
        "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "dd/MM/yyyy HH:mm",
    ]
    for name, options, delay in (("strict", [], None), ("given", format_args, 2.0)):
        output_args = ["--output", str(tmp_path / name), "--reports", "trips"]
        cli.main(["deliveries", "--trips", trips, *options, *output_args])
        assert values(read_source(spark, tmp_path / name / "trips"), "delay_hours") == [
            delay
        ]


def test_convert_preserves_raw_strings_and_audits_with_custom_formats(
    spark, csv_file, tmp_path
):
    export = csv_file("header\nt1,05.03.2025\n")
    table = str(tmp_path / "commerce_txns.parquet")
    cli.main(
        ["convert", "--export", export, "--feed", "commerce_txns", "--table", table]
        + ["--date-layouts", "dd.MM.yyyy", "--output", str(tmp_path / "out")]
    )
    assert values(read_source(spark, table), "order_date") == ["05.03.2025"]
    assert not any(
        values(read_source(spark, tmp_path / "out/losses"), "unreadable_count")
    )


def test_streaming_job_supports_custom_formats_and_quoted_fields(
    spark, csv_file, tmp_path
):
    csv_file(
        'header\no1,"p ""1"", a",2025-03-01T10:00,190,70,ONLINE\n', "inbox/readings.csv"
    )
    source = str(tmp_path / "inbox")
    table = str(tmp_path / "vitals")
    cli.main(
        [
            "stream-vitals",
            "--readings",
            source,
            "--landing-format",
            "csv",
            "--table",
            table,
        ]
        + ["--time-layouts", "yyyy-MM-dd'T'HH:mm"]
    )
    actual = rows(vitals_table(spark, table).read(), "patient_id", "reading_ts")
    assert actual == [('p "1", a', utc("2025-03-01 10:00"))]


def test_job_without_target_table_requires_output(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["kyc", "--customers", "unused"])
    assert "--output" in capsys.readouterr().err


def test_missing_required_column_exits_with_single_line_error(csv_file, tmp_path):
    with pytest.raises(SystemExit, match=r"\Atallymill kyc: .*`onboarding_date`.*\Z"):
        cli.main(
            [
                "kyc",
                "--customers",
                csv_file("id\n1\n"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
