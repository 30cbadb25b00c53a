"""Metrics that can be computed in a single pass or incrementally by merging partial aggregates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Figure:
    """A metric defined by partial aggregates (`parts`) and a finalizer (`finish`) combining them.

    Each part is a (function, argument) pair, where the function is count, sum, min or max. All
    expressions are SQL strings so that persistent views can use the metric too.
    """

    parts: Sequence[tuple[str, str]]
    finish: Callable[..., str] = str

    @classmethod
    def of(cls, function: str, argument: str) -> "Figure":
        """Create a metric from a single aggregate."""
        return cls([(function, argument)])

    @property
    def parts_sql(self) -> list[str]:
        return [f"{function}({argument})" for function, argument in self.parts]

    @property
    def sql(self) -> str:
        """The SQL expression that computes the metric in a single pass."""
        return self.finish(*self.parts_sql)

    @property
    def mergers(self) -> list[str]:
        """The SQL function that merges each partial aggregate across batches."""
        return [
            "sum" if function == "count" else function for function, _ in self.parts
        ]
