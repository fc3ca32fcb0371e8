"""Business constants of the service-offer roll-out, gathered in one frozen object.

Every report takes a ``Config``; the defaults describe the switch from service
offer 1.0 ("legacy") to 2.0 ("current") on 2025-06-25.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Day the current service offer replaced the legacy one.
    cutover: dt.date = dt.date(2025, 6, 25)
    # Values of the contract's offer-version column.
    legacy_version: str = "1.0"
    current_version: str = "2.0"
    # Lease states that count as a live lease.
    live_lease_states: tuple[str, ...] = ("active", "ending")
    # Contract states that count as a running contract.
    running_contract_states: tuple[int, ...] = (5, 7, 8, 12, 13, 14, 16)
    # Package ids of the legacy offer: 1 = inspection, 3 = full service.
    inspection_package: int = 1
    full_service_package: int = 3
    # Case-sensitive phrases that mark the current offer's tiers in a package name,
    # in output-column order: basis, komfort, unlimited.
    tier_phrases: tuple[str, ...] = ("Plan Basis", "Plan Komfort", "Plan Unlimited")
    tier_columns: tuple[str, ...] = ("basis", "komfort", "unlimited")
    # Consent option that marks an employer who opted out of the current service.
    opt_out_value: str = "opt-out"
    # Size of the largest-contracts reports.
    top_k: int = 4000
    # Reporting day of the mixed-grain reports: weeks inside its month, months before.
    as_of: dt.date = dt.date(2025, 9, 15)
    # Share of entitled employees the coverage report must reach.
    coverage_share: str = "0.7"
    # Quantiles of the contract-size report.
    size_quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
    # Events delivered later than this after they happened are set aside.
    allowed_lateness: dt.timedelta = field(default=dt.timedelta(days=3))

    # Days after an employer's consent from which a contract without a booking counts as idle.
    idle_days: int = 90

    @property
    def legacy_packages(self) -> tuple[int, int]:
        return (self.inspection_package, self.full_service_package)


DEFAULT = Config()
