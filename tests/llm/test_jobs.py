"""CLI tests for the corpus jobs. All text, URLs and credentials are synthetic."""

import pytest

from tallymill import cli
from tallymill.llm.jobs import JOBS
from tests.support import values

LINE = "a plain line that says the same thing in just over ten words"
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        (1, LINE, "en", "notes"),
        (2, LINE, "en", "notes"),
        (3, "Schlüssel für später: token=a1B2c3D4e5F6", "de", "notes"),
    ),
    "labels": ("doc_id long, quality int", (1, 1), (3, 0)),
    "benchmark": ("item_id long, text string", (7, LINE)),
    "pages": (
        "page_id long, url string",
        (1, "x://bets.org/"),
        (2, "x://bets.org/help/"),
    ),
    "urls": ("url string, blocked boolean", *[("x://bets/", True)] * 2),
    "findings": (
        "path string, value string, before string, after string, is_secret boolean",
    ),
}


@pytest.mark.parametrize(
    ("command", "report", "column", "expected"),
    [
        ("quality --documents documents --labels labels", "kept", "doc_id", [1, 2]),
        ("exact-dedup --documents documents", "kept", "doc_id", [2, 3]),
        ("near-dedup --documents documents --k 3", "classes", "class_id", [1, 1, 3]),
        (
            "decontaminate --documents documents --benchmark benchmark",
            "kept",
            "doc_id",
            [3],
        ),
        (
            "language --documents documents --examples documents",
            "languages",
            "lang",
            "de en en",
        ),
        (
            "lm-score --documents documents --training documents",
            "scores",
            "n_known",
            [5, 14, 14],
        ),
        (
            "secret-candidates --documents documents",
            "candidates",
            "value",
            "a1B2c3D4e5F6",
        ),
        (
            "secret-scan --documents documents --findings findings",
            "findings",
            "doc_id",
            [3],
        ),
        (
            "url-filter --pages pages --examples urls",
            "verdicts",
            "verdict",
            "block block",
        ),
        (
            "url-filter --pages pages --examples urls --allow org/help/",
            "verdicts",
            "verdict",
            "allow block",
        ),
        ("tokenize --documents documents", "tokens", "round_trips", [True] * 3),
        ("shard --documents documents --table shards", "assignments", "shard", "s s s"),
    ],
)
def test_job_writes_report(
    spark, frame, tmp_path, monkeypatch, command, report, column, expected
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    args = command.split()
    for table_name in TABLES.keys() & args:
        frame(*TABLES[table_name]).write.parquet(str(tmp_path / table_name))
    resolved_args = [
        str(tmp_path / arg) if arg in [*TABLES, "shards"] else arg for arg in args
    ]
    cli.main(
        [*resolved_args, "--output", str(tmp_path / "out"), "--reports", report], JOBS
    )
    actual = sorted(values(spark.read.parquet(str(tmp_path / "out" / report)), column))
    assert actual == (expected.split() if isinstance(expected, str) else expected)
