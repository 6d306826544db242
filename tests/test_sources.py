"""CSV readers on small files the tests write, including odd cells."""

from __future__ import annotations

import datetime as dt

import pytest


def test_pandas_edge_round_trip_and_size_check(spark):
    import pandas as pd

    from lakeshore.sources.pandas_edge import TooLargeForPandas, from_pandas, to_pandas_bounded
    frame = pd.DataFrame({"NISCode": ["01000", "21004"], "RentP50": [800.0, None]})
    df = from_pandas(spark, frame, "NISCode string, RentP50 double")
    back = to_pandas_bounded(df, 2)
    assert list(back.NISCode) == ["01000", "21004"] and pd.isna(back.RentP50[1])
    with pytest.raises(TooLargeForPandas):
        to_pandas_bounded(df, 1)
