"""Music catalogue: release calendar, published artists and the most streamed genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import default
from tallymill.functions.dates import calendar_columns, month_start
from tallymill.operators.answers import MAX_LIST_LENGTH, collect_values
from tallymill.operators.conform import as_date
from tallymill.operators.ordering import distinct_values, top_groups
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

TRACK_TYPES = {"release_date": "date", "stream_count": "bigint"}
TRACK_LABELS = ("artist_name", "genre", "status")


def load_music_tracks(spark: SparkSession, path: Source) -> DataFrame:
    """Load tracks, parsing the release date and stream count."""
    return read_typed(spark, path, TRACK_TYPES, TRACK_LABELS)


def _filter_published(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "Published")


def fill_missing_genre(df: DataFrame) -> DataFrame:
    """Fill null genres with `Uncategorized`. Blank genres are left unchanged."""
    return df.withColumn("genre", default("genre", "Uncategorized"))


def add_release_calendar(df: DataFrame) -> DataFrame:
    """Add `release_year`, `release_month` and the `release_month_start` timestamp."""
    release_date = as_date(df, "release_date")
    month_start_column = {
        "release_month_start": month_start(release_date, as_date=False)
    }
    return df.withColumns(
        calendar_columns(release_date, "release") | month_start_column
    )


def published_artists(df: DataFrame) -> DataFrame:
    """Return the distinct artists with a published track, in ascending order."""
    return distinct_values(_filter_published(df), "artist_name")


def unique_published_artists(
    df: DataFrame, max_length: int = MAX_LIST_LENGTH
) -> list[str | None]:
    """Collect `published_artists` as a list, raising an error if it exceeds `max_length`."""
    return collect_values(published_artists(df), max_length)


def top_n_genres_by_streams(
    df: DataFrame, n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the top `n` genres by published track streams, with their rank in `rank_col` if given."""
    return top_groups(
        _filter_published(df), "genre", n, rank_col, total_streams=F.sum("stream_count")
    )


def run(spark: SparkSession, tracks: Source, *, top_n: int = 10) -> Reports:
    """Rank genres by streams, add release calendar columns and list published artists."""
    tracks_df = fill_missing_genre(load_music_tracks(spark, tracks))
    return Reports(
        top_genres=lambda: top_n_genres_by_streams(tracks_df, top_n, "position"),
        tracks=lambda: add_release_calendar(tracks_df),
        published_artists=lambda: published_artists(tracks_df),
    )
