"""The categorical and numeric feature columns used by a model."""

from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class FeatureSet:
    """Feature column names. Columns listed as categorical are treated as such for any data type."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, with categorical features first."""
        return self.categorical + self.numeric

    def without(self, *names: str) -> Self:
        """Return a copy that excludes the given features."""
        return type(self)(
            categorical=tuple(name for name in self.categorical if name not in names),
            numeric=tuple(name for name in self.numeric if name not in names),
        )

    def plus(self, other: Self) -> Self:
        """Return a copy with the features of ``other`` appended."""
        return type(self)(
            self.categorical + other.categorical, self.numeric + other.numeric
        )
