"""Job entry points that run each audit on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.audits import inputs, people
from tablepulse.plans.daily import in_covered_window, get_required_columns
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def source_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate required input columns, then count duplicate, orphaned and invalid records."""
    sources = Workspace(spark, data_dir, settings).sources
    required_columns = get_required_columns()
    sources.require({table: required_columns[table] for table in inputs.CHECKED_TABLES})
    return inputs.build_quality_report(sources)


def late_arrival_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count late-arriving queries per day to size lookback windows and detect export outages."""
    return inputs.count_late_arrivals(Workspace(spark, data_dir, settings).queries)


def noise_exclusion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw accesses that are kept and those excluded by each rule."""
    return inputs.count_noise_exclusions(Workspace(spark, data_dir, settings).log)


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tables that the user access model undercounts because of late-arriving queries."""
    workspace = Workspace(spark, data_dir, settings)
    model = workspace.maintained("user_access")
    return inputs.find_access_drift(
        workspace.log.where(in_covered_window(model)), model.read()
    )


def identity_gap_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find logins that match no employee or resolve inconsistently across models."""
    workspace = Workspace(spark, data_dir, settings)
    return people.find_identity_gaps(workspace.queries, workspace.people)


def legacy_domain_logins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List legacy-domain logins and whether the domain mapping resolves them to an employee."""
    workspace = Workspace(spark, data_dir, settings)
    return people.find_legacy_logins(workspace.queries, workspace.people)


def alias_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest aliases for unmatched logins that resemble an employee's name."""
    workspace = Workspace(spark, data_dir, settings)
    return people.suggest_aliases(workspace.identities(), workspace.people)


def role_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active holders, queries and accessed tables per role over the last 90 days."""
    workspace = Workspace(spark, data_dir, settings)
    holders = workspace.people.holders.distinct()
    roles = workspace.sources["access_roles"]
    return people.summarize_role_usage(
        workspace.log, holders, roles, since=settings.days_ago(90)
    )


def leaver_access_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find former employees who still hold roles or have queried tables in the last 30 days."""
    workspace = Workspace(spark, data_dir, settings)
    identities = workspace.identities()
    employees = workspace.people.employees
    return people.find_former_employee_access(
        workspace.log, identities, employees, since=settings.days_ago(30)
    )
