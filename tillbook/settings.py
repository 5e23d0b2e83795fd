"""Run configuration."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Self

from tillbook.clocks import Clock, OffsetClock, FakeClock
from tillbook.functions.ledger import ERROR_TAGS


@dataclass(frozen=True)
class Settings:
    """Job parameters. Jobs take the current time from here rather than from the system clock.

    Attributes:
        run_at: Local time of the run, used to timestamp new rows and set the invoicing window.
        view_type: The POS view whose lines count as sales and returns.
        fee_sku: The pseudo-SKU used for the fee (levy), or None if there is no fee.
        service_skus: SKUs of non-stock items.
        days_back: Number of days before the run date to invoice.
        tax_expense_code: The ERP expense code for sales tax.
        fee_expense_code: The ERP expense code for the fee.
        retry_classes: Error classes whose transactions are retried on every sync.
        batch_size: Approximate number of new lines per ingest, oldest first; None loads all.
        as_of: Overrides the run date derived from `run_at`, e.g. for runs that continue past
            midnight.
        strict_stock: Whether syncs use running stock balances and revalidate every warehouse they
            assigned, so that even a retried delivery cannot consume reserved stock.
    """

    run_at: datetime
    view_type: str = "RetailTransactionStockView"
    fee_sku: str | None = "FEE"
    service_skus: tuple[str, ...] = ("SVC",)
    days_back: int = 30
    tax_expense_code: int = 1
    fee_expense_code: int = 2
    retry_classes: tuple[str, ...] = ("rejected",)
    batch_size: int | None = None
    as_of: date | None = None
    strict_stock: bool = False

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is not None:
            raise ValueError(
                "run_at must be a local time without a zone, like the tills' times"
            )
        if self.days_back < 1:
            raise ValueError("days_back must be at least 1")
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        if not set(self.retry_classes) <= ERROR_TAGS.keys():
            raise ValueError(f"retry_classes must be among {', '.join(ERROR_TAGS)}")

    @property
    def run_date(self) -> date:
        """The date of the run. This business day is still open, so it is never invoiced."""
        return self.as_of or self.run_at.date()

    @property
    def window_start(self) -> date:
        """The first date in the invoicing window."""
        return self.run_date - timedelta(days=self.days_back)

    @property
    def window_days(self) -> list[date]:
        """All dates in the invoicing window."""
        return [
            self.window_start + timedelta(days=offset)
            for offset in range(self.days_back)
        ]

    def running_clock(self) -> Clock:
        """Return a clock that advances in real time from `run_at`, for long-running jobs."""
        return OffsetClock(self.run_at)

    def ticking_clock(self) -> Clock:
        """Return a fake clock that starts at `run_at` and never sleeps, for simulated runs."""
        return FakeClock(self.run_at)

    def at(self, clock: Callable[[], datetime]) -> Self:
        """Return a copy of these settings with `run_at` set to the clock's current time."""
        return replace(self, run_at=clock())
