"""Tests for ratings, departments, payroll, film crews and players. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tallymill.sources.lines import BYTE_ORDER_MARK
from tallymill.workforce import departments, film_crew, payroll, players, ratings
from tests.support import assert_rows, day, rows, values

STAFF = """\
first_name,last_name,department_id,salary
Ada,Quill,2,7000.1
Bo,Reed,2,7000.2
Cy,Moss,1,14000.3
Di,Fern,,14000.3
Ed,Vale,3,7000
Flo,Birch,3,4000
"""
PLAYERS = """\
player_name,country,role,age,runs,wickets
Ada,North,Bowler,20,100,7
Bo,North,Bowler,21,101,9
Cy,North,Bowler,21,100,
Di,North,Batter,30,100,0
Ed,South,Batter,,400,1
Flo,,,25,,
"""


@pytest.mark.usefixtures("either_ansi_mode")
def test_ratings_join_handles_mixed_key_types_and_byte_order_mark(spark, csv_file):
    names = (
        "employee_id,first_name,last_name,full_name\n1,Ada,Quill,\n2,Bo,Reed,B. Reed\n"
    )
    reviews = "employee_id,department,rating\n 1 ,Ops,Poor\n2.0,,Poor\n2,Ops,Good\ntemp,Ops,Poor\n"
    reports = ratings.run(
        spark, csv_file(BYTE_ORDER_MARK + names), csv_file(reviews, "r.csv")
    )
    assert_rows(
        reports["rated"], [("Ada Quill", "Ops", "Poor"), ("B. Reed", None, "Poor")]
    )
    assert reports["reviews"].count() == 3


def test_department_check_is_union_of_joined_known_and_orphan_reports(spark, csv_file):
    path = csv_file(
        "department_id,department_name\n1,Ops\n1,Operations\n2,\n,Nowhere\n", "d.csv"
    )
    reports = departments.run(spark, csv_file(STAFF), path)
    joined_rows = [("Ada", None), ("Bo", None), ("Cy", "Ops"), ("Cy", "Operations")]
    assert_rows(reports["joined"].select("first_name", "department_name"), joined_rows)
    assert values(reports["known"], "first_name") == ["Ada", "Bo", "Cy"]
    assert values(reports["orphans"], "first_name") == ["Di", "Ed", "Flo"]
    assert_rows(
        reports["check"].select("section", "first_name", "department_name"),
        [("joined", *row) for row in joined_rows]
        + [("known", name, None) for name in ["Ada", "Bo", "Cy"]]
        + [("orphan", name, None) for name in ["Di", "Ed", "Flo"]],
    )


def test_payroll_ranking_breaks_ties_by_department(spark, csv_file):
    reports = payroll.run(spark, csv_file(STAFF))
    expected = [(1, None, 14000.3), (2, 1, 14000.3), (3, 2, 14000.3)]
    assert_rows(reports["department_payroll"], expected)
    assert values(reports["high_earners"], "first_name") == [
        "Ada",
        "Bo",
        "Cy",
        "Di",
        "Ed",
    ]


def test_payroll_accepts_sql_predicate_and_query(spark, csv_file):
    query = "SELECT min(salary) FROM employees"
    reports = payroll.run(
        spark, csv_file(STAFF), condition="last_name LIKE 'B%'", query=query
    )
    assert rows(reports["department_payroll"]) == [(1, 3, 4000.0)]
    assert rows(reports["answer"]) == [(4000.0,)]


def test_job_and_individual_transforms_rank_crew_by_valid_payments(
    spark, frame, csv_file
):
    crew_rows = [("c1", "Ada", "Sound"), ("c2", "Bo", "Sound")]
    crew_rows += [("c3", "Cy", "Set"), ("c4", "Di", "Set")]
    crew_df = frame("crew_id string, crew_name string, department string", *crew_rows)
    path = csv_file("""
        id,crew,date,amount,status
        p1,c1,2025-03-05,5,
        p2,c2,someday,6,Failed
        p3,c3,2025-03-05,1,Paid
        ,c4,2025-03-05,9,Paid
        p5,c4,2025-03-05,NaN,Paid
    """)
    expected = [("Sound", "c2", "Bo", 6.0, 1), ("Sound", "c1", "Ada", 5.0, 2)]
    expected.append(("Set", "c3", "Cy", 1.0, 1))
    reports = film_crew.run(spark, crew_df, path)
    assert_rows(reports["ranking"], expected)
    assert values(reports["unpaid"], "crew_name") == ["Di"]

    payments_df = film_crew.load_and_clean_payments(
        spark, path, film_crew.define_payment_schema()
    )
    assert rows(payments_df)[0] == (
        "p1",
        "c1",
        day("2025-03-05"),
        5.0,
        "Pending",
        2025,
        3,
    )
    joined_df = film_crew.join_crew_with_payments(crew_df, payments_df)
    assert_rows(film_crew.rank_crew_by_total_payment(joined_df), expected)


def test_player_statistics(spark, csv_file):
    reports = players.run(
        spark, csv_file(PLAYERS), countries=["North", "South"], floor=400
    )
    roles = [
        ("Bowler", 20.67, 301, 9, 3),
        ("Batter", 30.0, 500, 1, 2),
        (None, 25.0, None, None, 1),
    ]
    assert_rows(reports["roles"], roles)
    selected_countries = [
        ("North", 4, 401, 100.3, True),
        ("South", 1, 400, 400.0, False),
    ]
    assert_rows(
        reports["countries"], [*selected_countries, (None, 1, None, None, False)]
    )
    assert rows(reports["countries_over_floor"]) == [("North", 401)]
    assert rows(reports["player_count"]) == [(6,)]


def test_player_sorting_filtering_and_aggregation(spark, csv_file):
    df = players.load_players(spark, csv_file(PLAYERS))
    sorted_names = values(players.sort_players(df), "player_name")
    assert sorted_names == ["Flo", "Di", "Bo", "Cy", "Ada", "Ed"]
    is_under_30 = F.col("age") < 30
    filtered_df = players.find_players(
        df, "country = 'North'", is_under_30, order="wickets desc"
    )
    assert_rows(
        filtered_df.select("position", "player_name"),
        [(1, "Bo"), (2, "Ada"), (3, "Cy")],
    )
    assert_rows(
        players.player_counts(df, "country"), [("North", 4), ("South", 1), (None, 1)]
    )
    assert_rows(
        players.country_runs(df), [("North", 401), ("South", 400), (None, None)]
    )
    assert_rows(
        players.country_avg_runs(df), [("North", 100.3), ("South", 400.0), (None, None)]
    )
