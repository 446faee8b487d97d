"""Model inputs and the test that a row can be scored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schemas import FEATURES, TRANSACTION

_KINDS = {f.name: f.dataType for f in TRANSACTION.fields}


def valid_features(features=FEATURES) -> Column:
    """True when every model input is present and no double among them is NaN."""
    ok = F.lit(True)
    for name in features:
        c = F.col(name)
        ok = ok & c.isNotNull()
        if isinstance(_KINDS.get(name), T.DoubleType):
            ok = ok & ~F.isnan(c)
    return ok


def usable_label(label: str = "is_fraud") -> Column:
    """True when the label is 0 or 1."""
    return F.col(label).isin(0, 1)
