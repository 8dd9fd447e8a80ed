"""Arrow-batched pandas UDFs around ``distributions`` for use on aggregated rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from playerlytics.functions import distributions as dist


def _map(fn, *cols):
    return pd.Series([fn(*vals) for vals in zip(*cols)], dtype="float64")


@pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _map(lambda v: float("nan") if pd.isna(v) else dist.normal_two_sided(float(v)), z)


@pandas_udf(DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map(lambda a, b: float("nan") if pd.isna(a) or pd.isna(b) else dist.t_two_sided(float(a), float(b)), t, df)


@pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _map(lambda a, b: float("nan") if pd.isna(a) or pd.isna(b) else dist.chi2_sf(float(a), float(b)), x, dof)


@pandas_udf(DoubleType())
def ks_pvalue_udf(d: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
    return _map(
        lambda a, b, c: float("nan") if pd.isna(a) else dist.ks_two_sided(float(a), int(b), int(c))[0], d, n1, n2
    )
