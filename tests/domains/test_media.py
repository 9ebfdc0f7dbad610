"""Tests for the advertising, music catalogue and library circulation jobs."""

import pytest

from tallymill.media import ads, circulation, music
from tests.support import assert_rows, day, rows, utc, values

IMPRESSIONS = """\
impression_id,campaign_id,impression_ts,watched_seconds,ad_length_seconds,spend_amount,\
delivery_status,clicked
i1,c1,2025-01-01 00:30:00,8,10,2,DELIVERED,Y
,c1,2025-01-01 23:30:00,4,10,3,DELIVERED,y
i3,c2,2025-01-02 00:00:00,1,0,5,DELIVERED,N
i4,c2,2025-01-02 00:00:00,9,10,50,FAILED,Y
i5,c9,2025-01-02 00:00:00,9,10,,DELIVERED,Y
"""
CAMPAIGNS = "campaign_id,campaign_name\nc2,Old name\nc2,New name\nc1,Spring\nc3,Idle\n"


@pytest.fixture
def ad_reports(spark, csv_file):
    return ads.run(
        spark, csv_file(IMPRESSIONS), csv_file(CAMPAIGNS, "campaigns.csv"), top_n=2
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_engagement_bands(frame):
    expected = {
        (15.0, 10.0): (150.0, "High"),
        (8.0, 10.0): (80.0, "High"),
        (4.0, 10.0): (40.0, "Medium"),
        (2.0, 10.0): (20.0, "Low"),
        (None, 10.0): (None, "Low"),
        (5.0, None): (0.0, "Low"),
        (None, 0.0): (0.0, "Low"),
    }
    impressions_df = frame(
        "watched_seconds double, ad_length_seconds double", *expected
    )
    engagement_df = ads.add_engagement_metrics(impressions_df)
    assert rows(engagement_df, "watch_pct", "engagement_band") == list(
        expected.values()
    )


def test_both_campaign_summaries_count_only_delivered_impressions(ad_reports):
    expected = [("c1", "Spring", 1, 5.0, 1)]
    expected += [("c2", name, 1, 5.0, 0) for name in ("Old name", "New name")]
    assert_rows(ad_reports["performance"], expected)
    assert_rows(
        ads.campaign_performance_summary(ad_reports["banded_impressions"]), expected
    )


def test_top_campaigns_break_spend_ties_by_id_and_name(ad_reports):
    expected = [(1, "c1", "Spring", 5.0, 1, 1), (2, "c2", "New name", 5.0, 1, 0)]
    assert rows(ad_reports["top_campaigns"]) == expected


def test_daily_engagement(ad_reports):
    assert_rows(
        ad_reports["daily_engagement"],
        [
            ("c1", day("2025-01-01"), 2, 1, 1, 0, 0.5, 5.0),
            ("c2", day("2025-01-02"), 1, 0, 0, 1, 0.0, 0.0),
            ("c9", day("2025-01-02"), 1, 1, 0, 0, 1.0, None),
        ],
    )


def test_music_catalogue(spark, csv_file):
    path = csv_file("""
        track_id,artist_name,genre,release_date,status,stream_count
        t1,Wren,Jazz,2025-03-31,Published,3000000000
        t2,Wren,Folk,2025-04-01,Published,3000000000
        t3,Lark,,someday,Published,7
        t4,Crow,Pop,2025-04-01,Draft,9000000000
        t5,Lark,Ska,2025-04-01,Published,
    """)
    reports = music.run(spark, path, top_n=3)
    expected_genres = [
        (1, "Folk", 3_000_000_000),
        (2, "Jazz", 3_000_000_000),
        (3, "Uncategorized", 7),
    ]
    assert rows(reports["top_genres"]) == expected_genres
    date_parts = rows(
        reports["tracks"], "release_year", "release_month", "release_month_start"
    )
    assert date_parts[:3] == [
        (2025, 3, utc("2025-03-01")),
        (2025, 4, utc("2025-04-01")),
        (None,) * 3,
    ]
    assert music.unique_published_artists(reports["tracks"]) == ["Lark", "Wren"]


def test_library_circulation(spark, csv_file):
    path = csv_file("""
        category,borrow_date,return_date
        Poetry,2025-01-01,2025-01-01
        Crime,2025-01-01,2025-01-22
        Travel,2025-01-01,
        Travel,2025-01-02,2025-01-01
    """)
    reports = circulation.run(spark, path)
    assert values(reports["valid_loans"], "days") == [0, 21]
    assert_rows(reports["popularity"], [("Crime", 1, True), ("Poetry", 1, False)])
    assert circulation.top_category(reports["popularity"]) == ("Crime", 1)
    assert circulation.top_category(reports["popularity"].limit(0)) is None
