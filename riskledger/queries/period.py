"""Reporting period for the built-in queries. The underlying plans accept arbitrary dates."""

from datetime import date, timedelta

from riskledger.functions.dates import month_ends
from riskledger.plans.features import OUTCOME_DAYS

YEAR_END = date(2024, 12, 31)
MONTH_ENDS = month_ends(date(2024, 1, 1), YEAR_END)

# Month ends whose outcome window closes by year end. The last four are used for backtesting.
CUTOFFS = [day for day in MONTH_ENDS if day + timedelta(days=OUTCOME_DAYS) <= YEAR_END]
BACKTEST_CUTOFFS = CUTOFFS[-4:]
