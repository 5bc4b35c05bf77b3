"""Price export job that writes per-asset price bars aligned with the feature files."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from moodgrid.defaults import CUTOFF, QUARTER_HOUR
from moodgrid.operators.prices import (
    deduplicate_prices,
    is_valid_price,
    price_bars,
    filter_asset_prices,
    usable_prices,
)
from moodgrid.schemas import TIME
from moodgrid.sources.asset_folders import AssetFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceExportResult:
    """The ``bars`` in the output folder after a run, and the number of invalid price rows."""

    bars: DataFrame
    unusable_rows: int


def export_price_bars(
    prices: DataFrame,
    rules: DataFrame,
    output: AssetFolder,
    period: timedelta = QUARTER_HOUR,
    cutoff: datetime | None = CUTOFF,
) -> PriceExportResult:
    """Write the price bars for each asset's token, sorted by time. Assets that share a token each get a copy."""
    bars = price_bars(
        deduplicate_prices(filter_asset_prices(usable_prices(prices, cutoff), rules)),
        period,
    )
    asset_bars = bars.join(rules.select("asset", "token"), "token").select(
        "asset", TIME, *bars.drop(TIME).columns
    )
    output.write(asset_bars, in_time_order=True)
    result = PriceExportResult(
        output.read(asset_bars.schema), prices.filter(~is_valid_price(cutoff)).count()
    )
    output.reports().add({"unusable_rows": result.unusable_rows})
    log.info(
        "Wrote price bars to %s; %d price rows were unusable",
        output.path,
        result.unusable_rows,
    )
    return result
