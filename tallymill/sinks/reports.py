"""Write a job's reports to Parquet or CSV files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tallymill.sources.files import CSV_DIALECT

FORMATS = {
    "parquet": {},
    # Timestamps are truncated to seconds. Values with line breaks must be read with `multiline`.
    "csv": {
        **CSV_DIALECT,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_reports(
    reports: Mapping[str, DataFrame],
    output_dir: str,
    names: Iterable[str] | None = None,
    file_format: str = "parquet",
) -> list[str]:
    """Write the named reports (all by default) to `<output_dir>/<name>` and return the paths.

    Writing fails if a report already exists, so each run needs its own output directory.
    """
    selected = list(reports if names is None else names)
    if unknown := [name for name in selected if name not in reports]:
        raise ValueError(
            f"no report named {', '.join(unknown)}; there are {', '.join(reports)}"
        )
    paths = [f"{output_dir.rstrip('/')}/{name}" for name in selected]
    for name, path in zip(selected, paths, strict=True):
        reports[name].write.save(path, file_format, **FORMATS[file_format])
    return paths
