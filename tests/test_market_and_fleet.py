"""Market and fleet figures against their reference SQL."""

from __future__ import annotations

import pytest

from lakeshore.plans import baskets, fleet, market
from tests.conftest import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (market.buy_or_rent_ranking, market.BUY_OR_RENT_RANKING_SQL),
    (market.housing_series_gaps, market.HOUSING_SERIES_GAPS_SQL),
    (market.buy_or_rent_hindsight, market.BUY_OR_RENT_HINDSIGHT_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (fleet.base_peak_fleet, fleet.BASE_PEAK_FLEET_SQL),
    (fleet.tip_share_by_pickup_zone, fleet.TIP_SHARE_BY_PICKUP_ZONE_SQL),
])
def test_job_matches_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())
