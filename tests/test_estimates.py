"""The sampled share of repeats against the exact one, with the sampling active."""

import pytest

from cartwheel.operators import repeats
from cartwheel.plans.estimates import removed_share
from cartwheel.sources.tables import month_events
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_removed_share_is_near_the_exact_share(spark, scale):
    events = month_events(spark, data_dir(scale))
    total = events.count()
    exact = 100 * (total - repeats.dedup_events(events).count()) / total
    assert removed_share(events).first()[0] == pytest.approx(exact, rel=0.1)


def test_no_rows_and_too_small_a_fraction(spark):
    events = month_events(spark, data_dir("sf0.001")).limit(0)
    assert removed_share(events).first()[0] == 0
    with pytest.raises(ValueError):
        removed_share(events, fraction=1e-15)
