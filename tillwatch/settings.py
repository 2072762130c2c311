"""Parameters of the loss-prevention jobs, gathered in one immutable object.

Every job takes a ``RiskSettings``; the defaults are the values the scoring
model was designed with. Change them by ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Behaviour rates compared with store peers, in this order.
PEER_METRICS = (
    "refund_rate",
    "void_rate",
    "override_rate",
    "avg_discount_pct",
    "cash_rate",
    "no_receipt_refund_rate",
)

# The additive measures of one employee-month, in output order.
COUNT_MEASURES = (
    "refund_count",
    "void_count",
    "override_count",
    "transaction_count",
    "cash_count",
    "refund_no_receipt_count",
    "high_discount_cash_count",
    "late_night_count",
    "high_risk_refund_count",
)
SUM_MEASURES = ("sum_discount_pct", "total_final_price", "total_discount")
MONTHLY_MEASURES = COUNT_MEASURES + SUM_MEASURES

# The two repeat fraud patterns reported per store.
PATTERN_COLUMNS = ("high_discount_cash_count", "refund_no_receipt_count")

# Reason codes, in tie-break order.
REASONS = ("refund", "void", "override", "cluster", "time")


@dataclass(frozen=True)
class RiskSettings:
    late_night_hour: int = 20
    high_value_price: float = 100.0
    high_discount_share: float = 0.3
    cash_label: str = "Cash"
    rolling_rows: int = 3
    peer_metrics: tuple[str, ...] = PEER_METRICS
    std_floor: float = 1e-6
    z_cut: float = 2.5
    iqr_multiplier: float = 1.5
    percentile_cut: float = 0.95
    cluster_features: tuple[str, ...] = PEER_METRICS[:5]
    n_clusters: int = 5
    cluster_seed: int = 42
    z_cap: float = 3.0
    # Weights of the refund, void, override, cluster and time components.
    weights: tuple[float, float, float, float, float] = (0.3, 0.2, 0.2, 0.2, 0.1)
    moderate_cut: float = 70.0
    high_cut: float = 85.0
    # Terminal score: weights of refund, void, override rates and high-risk employee share.
    terminal_weights: tuple[float, float, float, float] = (20.0, 20.0, 20.0, 40.0)
    terminal_scale: float = 100.0
    # Terminal bands are closed above at this value; higher scores get no band. None leaves the top open.
    terminal_band_top: float | None = 100.0
    # Feed the share of High employees per till-month into the terminal score (else it counts 0).
    terminal_uses_employee_share: bool = False
    target_recall: float = 0.75
    target_fpr: float = 0.10
    top_patterns: int = 5


DEFAULT = RiskSettings()
# Terminal scores from 0 to 100, all of them with a band.
HUNDRED_SCALE = {"terminal_scale": 1.0, "terminal_band_top": None}
