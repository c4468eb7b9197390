"""Business constants of the support reports, kept together so callers can
pass their own."""

from __future__ import annotations

from decimal import Decimal

# Roster codes and the hours they pay on the same day (codes are upper-case).
SHIFT_HOURS = {
    **{
        code: Decimal("7.5")
        for code in (
            "1", "2", "3", "3C", "CS1", "CS2", "CS3", "FC1", "FC1.5", "FC2", "FC2.5", "FC3",
            "FCW1", "FCW3", "IN", "M", "NS", "PL1", "PL2", "TS1", "TS2", "W1", "W1C", "W2", "WM",
        )
    },
    "A1": Decimal("4.5"),
    "A2": Decimal("4.5"),
    "N": Decimal("3.5"),
    "WN": Decimal("3.5"),
    "FCN": Decimal("3.0"),
    "FCWN": Decimal("3.0"),
}

# Night codes and the hours they carry over into the next day.
CARRY_HOURS = {
    "N": Decimal("4.0"),
    "WN": Decimal("4.0"),
    "FCN": Decimal("4.5"),
    "FCWN": Decimal("4.5"),
}

# Meeting codes in rule order: a title starting with the code, at most one
# space, then a hyphen; then AH for any title mentioning "all hand".
MEETING_CODE_PREFIXES = ("PR", "POC", "TR", "BS", "121", "MT", "O")
ALL_HANDS_CODE = "AH"


def meeting_rules() -> list[tuple[str, list[str]]]:
    """Ordered ``(code, case-insensitive LIKE patterns)`` for meeting titles."""
    rules = [(code, [f"{code}-%", f"{code} -%"]) for code in MEETING_CODE_PREFIXES]
    rules.append((ALL_HANDS_CODE, ["%all hand%"]))
    return rules


# Score of one credit of each task type.
TASK_WEIGHTS = {"task_1": 12, "task_2": 5, "task_3": 20, "task_4": 20, "task_5": 20}

# Email domains stripped from addresses to get a login.
DEFAULT_DOMAINS = ("@corp.test", "@desk.test")

# Length of the domain suffix dropped from chat-desk admin emails to get a login.
ADMIN_EMAIL_SUFFIX = 10

# Daily meeting hours deducted from a shift at most.
MEETING_CAP_HOURS = Decimal("7.5")

# Message types that are not replies to the customer.
NON_REPLY_TYPES = ("note", "note_and_reopen")

# Author id prefixes of agents and customers.
AGENT_PREFIX = "5"
CUSTOMER_PREFIX = "6"
