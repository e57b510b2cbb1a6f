"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating-system families recognised in a browser string, in matching order.
PLATFORM_RULES = ["Mac", "Windows", "Linux"]

# The page names the model counts; 'Cancellation Confirmation' is the churn event.
FEATURE_PAGES = [
    "About",
    "Add Friend",
    "Add to Playlist",
    "Downgrade",
    "Error",
    "Help",
    "Home",
    "Logout",
    "NextSong",
    "Roll Advert",
    "Save Settings",
    "Settings",
    "Submit Downgrade",
    "Submit Upgrade",
    "Thumbs Down",
    "Thumbs Up",
    "Upgrade",
    "Cancel",
    "Cancellation Confirmation",
]
# Logged-out pages that are valid in the log but never counted per session.
LOGGED_OUT_PAGES = ["Login", "Register", "Submit Registration"]
VALID_PAGES = FEATURE_PAGES + LOGGED_OUT_PAGES

CHURN_PAGE = "Cancellation Confirmation"
CANCEL_PAGE = "Cancel"

# HTTP statuses of the log.
STATUSES = [200, 307, 404]

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86400


def platform_of(user_agent: Column) -> Column:
    """First case-sensitive match of Mac, Windows, Linux in the agent, else Other.

    A null agent gives Other.
    """
    expr = F.lit("Other")
    for name in reversed(PLATFORM_RULES):
        expr = F.when(user_agent.contains(name), F.lit(name)).otherwise(expr)
    return expr


def page_column(page: str) -> str:
    """Column name of a page count: lower case, spaces as underscores."""
    return "page_" + page.lower().replace(" ", "_")


def status_column(status: int) -> str:
    return f"status_{status}"


def safe_name(kind: Column, value: Column) -> Column:
    """``kind_value`` with every run outside [a-z0-9] folded to one underscore."""
    cleaned = F.regexp_replace(F.regexp_replace(F.lower(value), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return F.when(value.isNull(), F.concat(kind, F.lit("_null"))).otherwise(F.concat(kind, F.lit("_"), cleaned))


def whole_seconds(epoch_ms: Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, dropping the sub-second part."""
    return F.floor(epoch_ms / MS_PER_SECOND).cast("long")


def second_timestamp(epoch_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds (UTC instant)."""
    return F.timestamp_seconds(whole_seconds(epoch_ms))


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date, whatever the
    session time zone."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("long")


def md5_order_key(seed: int, key: Column) -> Column:
    """Lower-case hex md5 of the UTF-8 text ``'<seed>:' + key``: a reproducible
    pseudo-random order that does not depend on partitioning."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))
