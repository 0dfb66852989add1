"""Attempt outcomes and their mapping to log statuses, output columns and keys."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when


@dataclass(frozen=True)
class Outcome:
    name: str
    statuses: tuple[str, ...]
    count_column: str
    payload_key: str
    export_key: str

    @property
    def pct_column(self) -> str:
        return f"{self.name}_pct"


# Agent statuses, mapped to the keys used by the dashboard and the saved exports.
SUCCESS = Outcome("success", ("task_completed",), "successes", "s", "SUCCESS")
LOGIN = Outcome(
    "login",
    ("login_requested", "reconnect_requested"),
    "logins",
    "l",
    "LOGIN_REQUESTED",
)
CAPTCHA = Outcome("captcha", ("captcha_requested",), "captchas", "ca", "CAPTCHA")
FAILED = Outcome("failed", ("task_failed",), "failures", "f", "FETCH_FAILED")
BLOCKED = Outcome("blocked", ("url_blocked",), "blocks", "b", "AGENT_BLOCKED")

OUTCOMES = (SUCCESS, LOGIN, CAPTCHA, FAILED, BLOCKED)
# Provider-side errors. Login prompts are excluded because the user can reauthenticate.
ERROR_OUTCOMES = (CAPTCHA, FAILED, BLOCKED)
COUNT_COLUMNS = ("attempts", *(outcome.count_column for outcome in OUTCOMES))


def has_outcome(*outcomes: Outcome, status: Column | str = "status") -> Column:
    """Check whether the status exactly matches any of the outcomes; false for a null status."""
    status_col = col(status) if isinstance(status, str) else status
    statuses = [value for outcome in outcomes for value in outcome.statuses]
    return status_col.isNotNull() & status_col.isin(statuses)


def outcome_name() -> Column:
    """Map the row's status to its outcome name, or ``other`` if no outcome matches."""
    names = [when(has_outcome(outcome), outcome.name) for outcome in OUTCOMES]
    return coalesce(*names, lit("other"))


def outcome_counts(*outcomes: Outcome) -> list[Column]:
    """Return aggregates for the total row count (``attempts``) and each given outcome's count."""
    return [
        count("*").alias("attempts"),
        *(
            count_if(has_outcome(outcome)).alias(outcome.count_column)
            for outcome in outcomes
        ),
    ]
