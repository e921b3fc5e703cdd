"""Business constants, source parsing rules and feature window settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from riskledger.errors import SettingError

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

# Values of the label column, ``estatus_cli``.
DELINQUENT = 1
GOOD = 0
UNDETERMINED = -1

# Event types used in features, and the name of the measure that sums each.
BONUS = "BOD"
VOUCHER = "Canje Vale"
LIMIT_CHANGE = "Incremento de Limite"
PAYMENT = "PAG"
EVENT_MEASURES = {
    "bod": BONUS,
    "cm": "CM",
    "canje_vale": VOUCHER,
    "incremento_de_limite": LIMIT_CHANGE,
    "pag": PAYMENT,
}
MEASURES = (*EVENT_MEASURES, "limite")

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Rules:
    """Rules for interpreting source codes, statuses and dates. Strings are matched exactly."""

    # Maps abbreviated payment codes to their canonical form.
    payment_codes: Mapping[str, str] = field(
        default_factory=lambda: {"P": "PAG", "B": "BOD"}
    )
    # Voucher types whose redemptions are included in the ledger.
    voucher_types: tuple[str, ...] = (
        "NORMAL",
        "SEMANASANTA2024",
        "VERANO2024",
        "DISTRIBUIDOR PROMOCION",
        "DV",
    )
    # Account statuses that determine the label.
    delinquent_statuses: tuple[str, ...] = (
        "JURIDICO",
        "GESTORIA",
        "CONVENIO COMERCIAL",
    )
    active_status: str = "ACTIVO"
    blocked_status: str = "BLOQUEADO"
    # Whether to accept day/month/year dates in addition to year-month-day.
    day_first_dates: bool = False


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class FeatureWindow:
    """Lookback window used to compute features from a client's history.

    The most recent ``blackout_days`` are excluded, and the preceding ``window_days`` are split into
    buckets of ``bucket_days``, newest first. The oldest bucket is dropped if it is incomplete.
    """

    window_days: int = 30
    blackout_days: int = 0
    bucket_days: int = 6

    def __post_init__(self) -> None:
        if self.blackout_days < 0:
            raise SettingError(f"blackout_days must not be negative: {self}")
        if not 1 <= self.bucket_days <= self.window_days:
            raise SettingError(f"bucket_days must lie from 1 to window_days: {self}")

    @property
    def n_buckets(self) -> int:
        return self.window_days // self.bucket_days

    @property
    def features(self) -> list[str]:
        """Feature names, ordered by measure and then by bucket."""
        return [
            feature_name(measure, k)
            for measure in MEASURES
            for k in range(self.n_buckets)
        ]


SCORING_WINDOW = FeatureWindow()
# Exclude the last week from training to avoid target leakage: delinquency is evident by then.
TRAINING_WINDOW = FeatureWindow(blackout_days=7)


def feature_name(measure: str, bucket: int) -> str:
    return f"{measure}_gpo_{bucket}"


def require_valid_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise SettingError(f"The threshold must lie from 0 to 1, not {threshold}")
