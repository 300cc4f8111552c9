"""Column expressions: rounding rules and label classifiers."""

from macropanel.functions.labels import (
    alert_tier,
    credit_depth,
    debt_sustainability,
    decade,
    fx_regime,
    inflation_band,
)
from macropanel.functions.rounding import (
    cents,
    exact_mean,
    exact_mean_from_parts,
    nan_to_null,
    r2,
    round_half_away,
)

__all__ = [
    "alert_tier",
    "cents",
    "credit_depth",
    "debt_sustainability",
    "decade",
    "exact_mean",
    "exact_mean_from_parts",
    "fx_regime",
    "inflation_band",
    "nan_to_null",
    "r2",
    "round_half_away",
]
