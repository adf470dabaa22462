"""Thresholds and limits. Out-of-range values raise an error and are never clamped."""

from dataclasses import dataclass
from datetime import timedelta

SEED = 42
ECE_BINS = 15
FRESHNESS_THRESHOLD = timedelta(hours=6)
HEARTBEAT_TIMEOUT = timedelta(seconds=60)


def require_range(
    name: str, value: float, low: float, high: float = float("inf")
) -> None:
    """Raise ``ValueError`` unless ``low <= value <= high``."""
    if not low <= value <= high:
        raise ValueError(f"{name} must lie within [{low}, {high}], not {value}")


@dataclass(frozen=True)
class PickRule:
    """Minimum forecast confidence and margin between the teams required to back the favourite."""

    min_conf: float = 0.54
    margin: float = 0.10

    def __post_init__(self) -> None:
        require_range("min_conf", self.min_conf, 0, 1)
        require_range("margin", self.margin, 0, 0.5)


@dataclass(frozen=True)
class DataQualityThresholds:
    """Thresholds a delivered source file must meet to pass the data quality gate."""

    freshness: timedelta = FRESHNESS_THRESHOLD
    missing_pct: float = 2.0

    def __post_init__(self) -> None:
        require_range("missing_pct", self.missing_pct, 0, 100)


@dataclass(frozen=True)
class CalibrationThresholds:
    """Maximum out-of-sample calibration error and class-averaged Brier score for a model."""

    ece: float = 0.03
    brier: float = 0.19

    def __post_init__(self) -> None:
        require_range("ece", self.ece, 0, 1)
        require_range("brier", self.brier, 0, 1)


@dataclass(frozen=True)
class CardRules:
    """Selection criteria for bet cards, and the reduced card count and stake when throttled."""

    min_gap: float = 0.06
    min_confidence: float = 75.0
    top: int = 3
    throttled_top: int = 1
    throttled_stake: float = 0.25

    def __post_init__(self) -> None:
        require_range("min_gap", self.min_gap, 0, 1)
        require_range("min_confidence", self.min_confidence, 0, 100)
        require_range("top", self.top, 1)
        require_range("throttled_top", self.throttled_top, 0, self.top)
        require_range("throttled_stake", self.throttled_stake, 0, 1)


@dataclass(frozen=True)
class RiskLimits:
    """The five risk limits on an account's positions."""

    single_risk_pct: float = 1.0
    drawdown_pct: float = 2.0
    open_positions: int = 8
    cluster_share: float = 0.4
    slippage_bps: float = 50.0

    def __post_init__(self) -> None:
        require_range("single_risk_pct", self.single_risk_pct, 0, 100)
        require_range("drawdown_pct", self.drawdown_pct, 0, 100)
        require_range("open_positions", self.open_positions, 1)
        require_range("cluster_share", self.cluster_share, 0, 1)
        require_range("slippage_bps", self.slippage_bps, 0)
