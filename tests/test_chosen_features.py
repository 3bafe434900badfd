"""Runs with the caller's own rate features, and the seat forecast built on a saved model."""

from __future__ import annotations

import json
import os

import pytest

from paxcast.operators import rates, sampling


@pytest.mark.parametrize("items,message", [
    ([], "at least one"), ([[]], "at least one"), (["NO_SUCH"], "unknown column: NO_SUCH"),
    (["OD", ["MONTH", "PNR_TYPE"]], "label"), (["FLOWN_STATUS"], "label"),
    ([["OD", "MONTH"], ["MONTH", "OD"]], "twice"), ([["OD", "OD"]], "twice")])
def test_unusable_specs_are_errors(items, message):
    with pytest.raises(ValueError, match=message):
        rates.feature_spec(items, ["OD", "MONTH", "PNR_TYPE", "FLOWN_STATUS"])


def test_balancing_needs_six_rows_of_the_smaller_class(spark):
    def rows(zeros, ones):
        labels = [0] * zeros + [1] * ones
        return spark.createDataFrame([(i, [float(i)], c) for i, c in enumerate(labels)],
                                     "row_id long, features array<double>, label int")

    assert sampling.class_sizes(rows(9, 6)) == {0: 9, 1: 6}
    assert sampling.class_sizes(rows(3, 3)) == {0: 3, 1: 3}
    for zeros, ones in ((9, 5), (9, 0)):
        with pytest.raises(ValueError, match="at least 6"):
            sampling.class_sizes(rows(zeros, ones))
