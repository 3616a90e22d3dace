"""Column expressions for a query's user, client and resource group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, substring_index

from tablepulse.functions.general import first_matching_label
from tablepulse.settings import LoginRules

# Placeholders for a missing client and for a missing resource group or team.
UNKNOWN_SOURCE = "<unknown>"
UNASSIGNED = "(unassigned)"


def normalized_login() -> Column:
    """Return the query's lowercased login as ``user_email``."""
    return lower("usr").alias("user_email")


def client_source() -> Column:
    """Return the query's client as ``source``, replacing nulls with ``UNKNOWN_SOURCE``."""
    return coalesce("source", lit(UNKNOWN_SOURCE)).alias("source")


def resource_group() -> Column:
    """Return the query's ``resource_group_id``, replacing nulls with ``UNASSIGNED``."""
    return coalesce("resource_group_id", lit(UNASSIGNED)).alias("resource_group_id")


def email_local_part(email: Column | str) -> Column:
    """Return the text before the first ``@``, or the whole string if there is none."""
    return substring_index(email, "@", 1)


def user_type(login: Column, rules: LoginRules) -> Column:
    """Classify a login as ``service_account`` or ``system``, defaulting to ``human``."""
    conditions = {
        "service_account": login.startswith(rules.service_prefix),
        "system": login == rules.system_login,
    }
    return first_matching_label(conditions, "human")


def is_human_query(rules: LoginRules) -> Column:
    """Return whether a query has a non-null login that is classified as human."""
    return col("usr").isNotNull() & (user_type(lower("usr"), rules) == "human")


def is_human() -> Column:
    """Return whether an enriched row belongs to a human user."""
    return col("user_type") == "human"


def is_team_member() -> Column:
    """Return whether an enriched row belongs to a human user with a known team (cost center)."""
    return is_human() & col("cost_center").isNotNull()
