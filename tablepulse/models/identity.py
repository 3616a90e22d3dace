"""Identity resolution: map logins to employees, teams and roles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from tablepulse.functions.general import any_null
from tablepulse.functions.labels import email_local_part, normalized_login, user_type
from tablepulse.settings import LoginRules
from tablepulse.sources.inputs import Sources
from tablepulse.sources.scratch import materialize

_EMPLOYEE_RECORD_COLUMNS = [
    "record_id",
    "full_name",
    "job_title",
    "cost_center",
    "cost_center_hierarchy",
]
HR_COLUMNS = ["employee_name", "job_title", "cost_center", "cost_center_hierarchy"]
_OUTPUT_COLUMNS = ["user_email", *HR_COLUMNS, "roles"]

REQUIRED_COLUMNS = {
    "employee_list": [
        *_EMPLOYEE_RECORD_COLUMNS,
        "primary_work_email",
        "first_name",
        "last_name",
        "active_status",
        "is_deleted",
    ],
    "email_aliases": ["login_email", "hr_email"],
    "role_grants": ["subject_user", "role_id"],
    "access_roles": ["id", "name"],
}


def get_distinct_logins(queries: DataFrame) -> DataFrame:
    """Return the distinct non-null logins in ``queries`` as ``user_email``."""
    return queries.where(col("usr").isNotNull()).select(normalized_login()).distinct()


def get_role_holders(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one (``user_email``, ``role_name``) row per user grant, without deduplicating."""
    role_names = roles.select(
        col("id").alias("role_id"), col("name").alias("role_name")
    )
    user_grants = grants.where(col("subject_user").isNotNull()).join(
        role_names, "role_id"
    )
    return user_grants.select(lower("subject_user").alias("user_email"), "role_name")


@dataclass(frozen=True)
class Identities:
    """HR attributes and roles for a set of distinct logins."""

    known: DataFrame
    rules: LoginRules

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add user type, HR attributes and roles to ``df`` with a single join on ``user_email``."""
        with_user_type = df.withColumn(
            "user_type", user_type(col("user_email"), self.rules)
        )
        return with_user_type.join(self.known, "user_email", "left")


@dataclass(frozen=True)
class People:
    """Reference data for resolving logins to employees and roles.

    Attributes:
        employees: HR employee records.
        aliases: Manually maintained login-to-HR-email overrides, or ``None`` to disable them.
        holders: The result of :func:`get_role_holders`.
    """

    employees: DataFrame
    aliases: DataFrame | None
    holders: DataFrame
    rules: LoginRules = LoginRules()

    @classmethod
    def of(cls, sources: Sources, rules: LoginRules) -> People:
        role_holders = get_role_holders(sources["role_grants"], sources["access_roles"])
        employees = sources.table("employee_list", REQUIRED_COLUMNS["employee_list"])
        return cls(employees, sources["email_aliases"], role_holders, rules)

    def without_overrides(self) -> People:
        """Return a copy that matches on the login only, without aliases or domain mappings."""
        return replace(self, aliases=None, rules=replace(self.rules, domain_pairs=()))

    def by_email(self) -> DataFrame:
        """Return the preferred HR ``record`` for each work email."""
        return self._best_record(col("primary_work_email"))

    def by_handle(self) -> DataFrame:
        """Return the preferred HR ``record`` for each ``first.last`` handle."""
        return self._best_record(concat("first_name", lit("."), "last_name"))

    def directory(self) -> DataFrame:
        """Union the email and handle lookups into one flat table, tagged by ``key_kind``."""
        emails = self.by_email().withColumn("key_kind", lit("email"))
        handles = self.by_handle().withColumn("key_kind", lit("handle"))
        combined = emails.unionByName(handles)
        return combined.select("key_kind", "lookup_key", "record.*", "candidate_count")

    def roles(self) -> DataFrame:
        """Return sorted role names per login with roles; the role count bounds the array size."""
        role_names = array_sort(collect_set("role_name"))
        return self.holders.groupBy("user_email").agg(role_names.alias("roles"))

    def resolve(self, logins: DataFrame) -> DataFrame:
        """Resolve each distinct ``user_email`` to its user type, HR record, match method and roles.

        The HR email is first matched against work emails. As a fallback, its local part is matched
        against ``first.last`` handles, regardless of domain.
        """
        return self._matched(
            self._with_hr_email(logins.join(self.roles(), "user_email", "left"))
        )

    def identify(self, logins: DataFrame, use_overrides: bool = True) -> Identities:
        """Return the identity attributes used by the models for each distinct ``user_email``."""
        people = self if use_overrides else self.without_overrides()
        return Identities(people.resolve(logins).select(*_OUTPUT_COLUMNS), self.rules)

    def identify_for(
        self, overrides_by_consumer: Mapping[str, bool], logins: DataFrame
    ) -> dict[str, Identities]:
        """Return :meth:`identify` results per consumer, sharing the lookup joins between them."""
        if len(overrides_by_consumer) == 1:
            return {
                consumer: self.identify(logins, use_overrides)
                for consumer, use_overrides in overrides_by_consumer.items()
            }
        candidate_emails = self._with_hr_email(
            logins.join(self.roles(), "user_email", "left")
        ).select(
            "user_email",
            "roles",
            posexplode(array("user_email", "hr_email")).alias(
                "resolved_by", "hr_email"
            ),
        )
        resolved = materialize(
            self._matched(candidate_emails).select("resolved_by", *_OUTPUT_COLUMNS)
        )
        overrides_applied = col("resolved_by") == 1
        return {
            consumer: Identities(
                resolved.where(overrides_applied == use_overrides).select(
                    *_OUTPUT_COLUMNS
                ),
                self.rules,
            )
            for consumer, use_overrides in overrides_by_consumer.items()
        }

    def _matched(self, logins: DataFrame) -> DataFrame:
        emails = self.by_email().select(
            col("lookup_key").alias("hr_email"), col("record").alias("by_email")
        )
        handles = self.by_handle().select(
            col("lookup_key").alias("handle"), col("record").alias("by_handle")
        )
        record = coalesce("by_email", "by_handle")
        matched_by = (
            when(col("by_email").isNotNull(), "email")
            .when(col("by_handle").isNotNull(), "handle")
            .otherwise("none")
        )
        return (
            logins.join(emails, "hr_email", "left")
            .join(handles, email_local_part("hr_email") == col("handle"), "left")
            .select(
                "user_email",
                user_type(col("user_email"), self.rules).alias("user_type"),
                "hr_email",
                "resolved_by",
                matched_by.alias("matched_by"),
                *(
                    record[field].alias(alias)
                    for field, alias in zip(
                        _EMPLOYEE_RECORD_COLUMNS, ["record_id", *HR_COLUMNS]
                    )
                ),
                "roles",
            )
        )

    def _best_record(self, key: Column) -> DataFrame:
        """Deduplicate employees by lowercased key, preferring active records, then the oldest."""
        is_valid = (
            ~col("is_deleted")
            & ~any_null(["first_name", "last_name"])
            & key.isNotNull()
        )
        sort_key = struct(~col("active_status").eqNullSafe(1), "record_id")
        return (
            self.employees.where(is_valid)
            .groupBy(lower(key).alias("lookup_key"))
            .agg(
                min_by(struct(*_EMPLOYEE_RECORD_COLUMNS), sort_key).alias("record"),
                count("*").alias("candidate_count"),
            )
        )

    def _with_hr_email(self, logins: DataFrame) -> DataFrame:
        """Add each login's HR join key (``hr_email``) and how it was derived (``resolved_by``)."""
        login_email = col("user_email")
        candidates: dict[str, Column] = {}
        if self.aliases is not None:
            alias_targets = self.aliases.groupBy(
                col("login_email").alias("user_email")
            ).agg(F.min("hr_email").alias("alias_target"))
            logins = logins.join(alias_targets, "user_email", "left")
            candidates["alias"] = col("alias_target")
        if self.rules.domain_pairs:
            domain_rewrites = (
                when(
                    login_email.endswith(f"@{old_domain}"),
                    concat(email_local_part(login_email), lit(f"@{new_domain}")),
                )
                for old_domain, new_domain in self.rules.domain_pairs
            )
            mapped_email = coalesce(*domain_rewrites)
            known_emails = self.by_email().select(
                col("lookup_key").alias("known_email")
            )
            # Use the login as the join key for unmapped domains to avoid skew from null keys.
            logins = logins.join(
                known_emails,
                coalesce(mapped_email, login_email) == col("known_email"),
                "left",
            )
            candidates["bridge"] = when(col("known_email").isNotNull(), mapped_email)
        candidates["login"] = login_email
        methods = (
            when(candidate.isNotNull(), method)
            for method, candidate in candidates.items()
        )
        return logins.withColumns(
            {
                "hr_email": coalesce(*candidates.values()),
                "resolved_by": coalesce(*methods),
            }
        )
