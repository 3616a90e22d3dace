"""Table key helpers and noise filtering rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, struct, substr

from tablepulse.functions.general import any_null
from tablepulse.settings import NoiseRules

TABLE_KEY_COLUMNS = ["catalog_name", "schema_name", "table_name"]


def table_key() -> Column:
    """Return the table key as a struct named ``table`` that sorts by catalog, schema and table."""
    return struct(*TABLE_KEY_COLUMNS).alias("table")


def prefixed_table_columns(prefix: str) -> list[str]:
    """Return prefixed column names for a second table in a row, such as ``partner_catalog``."""
    return [f"{prefix}_catalog", f"{prefix}_schema", f"{prefix}_table"]


def unpack_table_key(
    key_col: str, names: Sequence[str] = TABLE_KEY_COLUMNS
) -> list[Column]:
    """Unpack a :func:`table_key` struct into catalog, schema and table columns."""
    return [
        col(key_col)[field].alias(name) for field, name in zip(TABLE_KEY_COLUMNS, names)
    ]


def lowercase_table_columns(columns: Sequence[str] = TABLE_KEY_COLUMNS) -> list[Column]:
    """Lowercase the catalog, schema and table columns and alias them to ``TABLE_KEY_COLUMNS``."""
    return [
        lower(column).alias(name) for column, name in zip(columns, TABLE_KEY_COLUMNS)
    ]


def noise_conditions(rules: NoiseRules) -> dict[str, Column]:
    """Return the conditions that exclude an access, keyed by reason in order of precedence."""
    name = col("table_name")
    conditions = {
        "null_name": any_null(TABLE_KEY_COLUMNS),
        "system_catalog": col("catalog_name").isin(list(rules.catalogs)),
        "system_schema": col("schema_name").isin(list(rules.schemas)),
        "temp_table": name.startswith("tmp_"),
        "temp_lookalike": name.startswith("tmp") & (name != "tmp"),
        "build_temp": substr(name, lit(3)).contains("dbt_tmp"),
        "hidden_table": name.contains("$"),
    }
    if rules.keep_temp_lookalikes:
        del conditions["temp_lookalike"]
    return conditions


def is_tracked(rules: NoiseRules) -> Column:
    """Return whether no noise rule matches. A plain conjunction allows predicate pushdown."""
    return reduce(and_, (~condition for condition in noise_conditions(rules).values()))
