"""Circulation policy: the fixed rules of lending, as parameters with defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import Decimal

# The moment the loan snapshot was taken; the default "now" of every report.
DEFAULT_AS_OF = datetime(2025, 3, 1, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Policy:
    loan_days: int = 14  # a loan is due this many days after issue
    borrow_limit: int = 3  # most active loans a student may hold
    fine_per_day: Decimal = Decimal("20.00")  # charged per started day late
    list_size: int = 8  # length of each dashboard list and of recommendations
    notification_limit: int = 25  # newest notifications shown per student
    recent_days: int = 14  # look-back of the recent daily activity list
    retention_years: int = 1  # audit logs older than this are archived
    auth_limit: int = 8  # login and registration requests per minute per key
    scan_limit: int = 30  # issue and return requests per minute per key
    history_bonus: int = 8  # score bonus: the student borrowed from the category
    semester_bonus: int = 3  # score bonus: the category names the student's semester
    department_bonus: int = 5  # score bonus: the category names the student's department


DEFAULT_POLICY = Policy()
