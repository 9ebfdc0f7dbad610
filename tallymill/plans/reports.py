"""The result of a job: named reports, each built lazily on first access."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame


class Reports(Mapping[str, DataFrame]):
    """A lazy, read-only mapping from report name to DataFrame.

    Rankings and large joins trigger Spark jobs during planning, so each report is built only
    when it is requested.
    """

    def __init__(self, **builders: Callable[[], DataFrame]) -> None:
        self._builders = {name: cache(builder) for name, builder in builders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def __repr__(self) -> str:
        return f"Reports({', '.join(self)})"
