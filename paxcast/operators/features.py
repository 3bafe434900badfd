"""Feature selection, mean imputation and the model input vector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.operators.rates import DEFAULT_SPEC, rate_columns, spec_key_columns

ID_COLUMNS = ["PNR_KEY", "REC_LOCATOR", "PNR_CREATION_DATE"]
LABEL_COLUMNS = ["PNR_TYPE", "FLOWN_STATUS"]


def select_features(bookings: DataFrame, spec=DEFAULT_SPEC, labelled: bool = True) -> DataFrame:
    """Id columns, each spec key column once and, for training, the label columns."""
    cols = ID_COLUMNS + spec_key_columns(spec) + (LABEL_COLUMNS if labelled else [])
    return bookings.select(*cols)


def _as_number(c: str):
    # NaN counts as missing: Spark's avg would otherwise propagate it.
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Row-weighted mean of each column over its non-NULL, non-NaN values.

    One aggregate pass; the result is a single row of len(cols) numbers.
    """
    row = df.agg(*[F.avg(_as_number(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN by the given means; a column without a mean stays NULL."""
    return df.withColumns({
        c: F.coalesce(_as_number(c), F.lit(m).cast("double")) if m is not None else _as_number(c)
        for c, m in means.items()
    })


def mean_impute(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fill gaps in ``cols`` (default: the rate columns) with means over ``df`` itself."""
    cols = cols or rate_columns()
    return fill_means(df, column_means(df, cols))


def feature_array(cols: list[str] | None = None, name: str = "features"):
    cols = cols or rate_columns()
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(name)


def feature_matrix(encoded: DataFrame, cols: list[str] | None = None,
                   keep: list[str] | None = None, label: str = "FLOWN_STATUS") -> DataFrame:
    """``features`` array of the rate columns in spec order, plus ``label``.

    Gaps are filled with means over ``encoded`` first.
    """
    cols = cols or rate_columns()
    filled = mean_impute(encoded, cols)
    return filled.select(*(keep or []), feature_array(cols), F.col(label).cast("int").alias("label"))
