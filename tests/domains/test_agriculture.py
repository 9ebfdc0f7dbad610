"""Tests for the irrigation and field inspection jobs."""

from tallymill.agriculture import inspections, irrigation
from tests.support import assert_rows, day, rows


def test_top_crop_uses_total_water_across_months_and_breaks_ties_by_name(
    spark, csv_file
):
    path = csv_file("""
        crop_type,irrigation_date,liters_used
        Rice,2025-01-31,50
        Maize,2025-01-01,30
        Maize,2025-02-28,20
        Oats,2025-01-01,-1
        Oats,2025-01-01,
        ,,0
    """)
    monthly_df = irrigation.run(spark, path)["monthly_water"]
    assert_rows(
        monthly_df,
        [
            ("Maize", day("2025-01-01"), 30.0, True),
            ("Maize", day("2025-02-01"), 20.0, True),
            ("Rice", day("2025-01-01"), 50.0, False),
            (None, None, 0.0, False),
        ],
    )
    assert irrigation.top_crop_by_month(monthly_df) == "Maize"
    assert irrigation.top_crop_by_month(monthly_df.limit(0)) is None


def test_drops_inspections_missing_id_field_or_moisture_level(spark, csv_file):
    path = csv_file("""
        inspection_id,field_id,inspection_date,inspector_name,crop_type,moisture_level
        1,f1,2025-03-05,Ada,Rice,10
        2,f1,,,Rice,20
        3,,2025-03-05,Ada,Rice,90
        ,f1,2025-03-05,Ada,Rice,90
        5,f2,2025-03-05,Ada,Oats,NaN
    """)
    reports = inspections.run(spark, path)
    assert rows(reports["moisture"]) == [("Rice", 15.0)]
    cleaned_rows = rows(
        reports["inspections"], "inspector_name", "inspection_year", "inspection_month"
    )
    assert cleaned_rows == [("Ada", 2025, 3), ("Unknown", None, None)]
