"""Imputation, quantile flags and scaling. Fitted statistics are applied as constants, so new rows never change them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import finite, flag, literal, named, quote, varies
from offerlens.operators.distributions import TOLERANCE, compute_column_quantiles
from offerlens.operators.reshaping import unpivot_columns


@dataclass(frozen=True)
class QuantileFlag:
    """Flags values strictly above or strictly below a quantile. ``cut`` is the fitted threshold."""

    column: str
    fraction: float
    above: bool
    cut: float | None = None

    def flag(self) -> str:
        """Return an expression that is 1 strictly beyond the threshold, else 0. A missing value or threshold gives 0."""
        value = finite(quote(self.column))
        threshold = f"double({literal(self.cut)})"
        distance = f"{value} - {threshold}" if self.above else f"{threshold} - {value}"
        return flag(f"{distance} > {literal(TOLERANCE)}")


@dataclass(frozen=True)
class ColumnStatistics:
    """Fitted imputation values and quantile flags for numeric columns."""

    fills: dict[str, float]
    flags: dict[str, QuantileFlag]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        impute_cols: Sequence[str] = (),
        fill_overrides: Mapping[str, float] | None = None,
        flags: Mapping[str, QuantileFlag] | None = None,
    ) -> ColumnStatistics:
        """Compute exact medians and quantile thresholds in one scan.

        Each column in ``impute_cols`` takes its fill value from ``fill_overrides``, falling back to its median, then 0.
        """
        fill_overrides, flags = fill_overrides or {}, flags or {}
        median_specs = [
            (column, 0.5) for column in impute_cols if column not in fill_overrides
        ]
        quantiles = compute_column_quantiles(
            df, median_specs + [(spec.column, spec.fraction) for spec in flags.values()]
        )
        return cls(
            fills={
                name: (
                    fill_overrides[name]
                    if name in fill_overrides
                    else quantiles[name, 0.5] or 0.0
                )
                for name in impute_cols
            },
            flags={
                name: replace(spec, cut=quantiles[spec.column, spec.fraction])
                for name, spec in flags.items()
            },
        )

    @classmethod
    def from_record(cls, record: Mapping) -> ColumnStatistics:
        """Build an instance from the output of ``dataclasses.asdict``."""
        return cls(
            record["fills"],
            {name: QuantileFlag(**spec) for name, spec in record["flags"].items()},
        )

    def expressions(self) -> dict[str, str]:
        """Return expressions for the imputed columns and the flags. Flags use the values before imputation."""
        imputed_exprs = {
            name: f"coalesce({finite(quote(name))}, {literal(value)})"
            for name, value in self.fills.items()
        }
        return imputed_exprs | {name: spec.flag() for name, spec in self.flags.items()}

    def n_filled(self) -> str:
        """Return an expression that counts the imputed values in a row."""
        return " + ".join(flag(f"{finite(quote(name))} IS NULL") for name in self.fills)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the existing columns and add the flag columns."""
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.expressions().items()}
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises columns by mean and population standard deviation. MLlib uses the sample standard deviation."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute means and standard deviations in one scan. A constant column gets a deviation of 1 and scales to 0."""
        has_variance = varies("value")
        agg_exprs = named(
            mean=f"IF({has_variance}, avg(value), min(value))",
            deviation=f"IF({has_variance}, stddev_pop(value), 1D)",
        )
        means = dict.fromkeys(columns, 0.0)
        stddevs = dict.fromkeys(columns, 1.0)
        for position, mean, stddev in (
            unpivot_columns(df, columns).groupBy("position").agg(*agg_exprs).collect()
        ):
            means[columns[position]], stddevs[columns[position]] = (
                mean or 0.0,
                stddev or 1.0,
            )
        return cls(means, stddevs)

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns, in the order they were fitted."""
        return list(self.means)

    def expressions(self) -> dict[str, str]:
        """Return an expression for the standardised value of each column."""
        return {
            name: f"({quote(name)} - {literal(mean)}) / {literal(self.deviations[name])}"
            for name, mean in self.means.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.expressions().items()}
        )
