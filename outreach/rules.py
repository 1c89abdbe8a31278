"""Business settings of the outreach run.

Every threshold, status code, label and exclusion marker of the run lives here as one frozen
value, so a run is fully described by its ``Settings`` and its inputs. Nothing reads the clock:
``as_of`` stands in for "today".
"""

from __future__ import annotations

import dataclasses
import datetime as dt

DEFAULT_AS_OF = dt.date(2025, 4, 1)


@dataclasses.dataclass(frozen=True)
class Settings:
    as_of: dt.date = DEFAULT_AS_OF

    # Shard file names of the yearly roster and assignment exports (whole-name match).
    roster_shard_pattern: str = r"pr_registration_officeusers_\d{4}\.csv"
    assignment_shard_pattern: str = r"handlingHospital_\d{4}\.csv"

    # Purchases: "recent" means within this many calendar months before as_of.
    recent_purchase_months: int = 1
    # New buyers: exactly this many contracts, at least this many hospitals, at most this old.
    new_buyer_contracts: int = 1
    new_buyer_min_hospitals: int = 2
    new_buyer_max_age_days: int = 15

    # Meeting requests made by the rep: requester code, open status, answered statuses.
    rep_requester: str = "MR"
    open_status: str = "NEW"
    answered_statuses: tuple[str, ...] = ("FIXED", "CANCELED")
    # Doctor side: the status of a held meeting, from any requester.
    fixed_status: str = "FIXED"

    # Stall rules: minimum age in days of the latest chat / latest open request.
    chat_stall_days: int = 5
    meeting_stall_days: int = 5
    chat_stall_label: str = "メッセージ"
    meeting_stall_label: str = "面会"
    label_separator: str = "・"

    # Contact log suppression window, inclusive, in days before as_of.
    suppression_days: int = 30

    # Active doctors: seen within this many days; excluded hospitals and names (plain text).
    active_doctor_days: int = 7
    in_house_hospital_markers: tuple[str, ...] = ("Dr.NEXA", "テスト")
    test_name_marker: str = "test"

    # Opportunity patterns and the number of suggested hospitals per target.
    pattern_both: str = "Pattern Sα-3"
    pattern_case1: str = "Pattern Sα-1"
    pattern_case2: str = "Pattern Sα-2"
    pattern_none: str = "Pattern 0"
    max_suggestions: int = 3
    suggestion_separator: str = ", "

    def with_as_of(self, as_of: dt.date) -> "Settings":
        return dataclasses.replace(self, as_of=as_of)


DEFAULT = Settings()
