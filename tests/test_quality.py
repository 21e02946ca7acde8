"""Tests that single-pass and two-pass deduplication return the same events."""

import math
from collections import Counter

from tallydesk.operators import quality
from tallydesk.schemas import STAGED_TRADES
from tests.support import make_df
from tests.test_loading import make_staged_trade


def test_two_pass_deduplication_matches_single_pass(spark):
    deliveries = [
        make_staged_trade("once"),
        make_staged_trade("nan", quantity=math.nan),
        make_staged_trade("undated", None),
    ]
    deliveries += [
        make_staged_trade(None),
        make_staged_trade(None, received=1),
        make_staged_trade("once", source_feed=None),
    ]
    deliveries += [
        make_staged_trade("retried"),
        make_staged_trade("retried"),
        make_staged_trade("retried", "soon", received=1),
    ]
    staged_df = make_df(spark, deliveries, STAGED_TRADES)
    single_pass_df = quality.deduplicate(staged_df)
    two_pass_df = quality.deduplicate(staged_df, stored=True)
    assert two_pass_df.dtypes == single_pass_df.dtypes and two_pass_df.count() == 6
    assert Counter(map(repr, two_pass_df.collect())) == Counter(
        map(repr, single_pass_df.collect())
    )
