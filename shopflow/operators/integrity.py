"""Integrity rules as bulk jobs. Each check returns violations as ``table_name, rule, row_key``.

An empty result means the data is valid. Checks read whole tables in one pass each and are
built to survive hot keys: searches for orphans and broken unique keys first reduce to distinct
values with partial aggregation, and only the (usually few) offending ones are joined back to rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shopflow.functions.columns import canonical_enum, is_one_of_ignoring_case, text_key
from shopflow.schema import (
    BYTE_LIMITS,
    CHAR_LIMITS,
    ENUMS,
    JSON_COLUMNS,
    RATING_RANGE,
    RELATIONSHIPS,
    REQUIRED,
    TABLE_NAMES,
    UNIQUE_KEYS,
    primary_key,
)
from shopflow.sources.storage import key_tasks

VIOLATION_SCHEMA = "table_name string, rule string, row_key long"

#: Bytes of table files whose primary keys one task counts: about a million rows.
KEY_BYTES_PER_TASK = 16 << 20


def _violations(df: DataFrame, table: str, rule: F.Column | str) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"),
        rule_col.alias("rule"),
        F.col(primary_key(table)).cast("long").alias("row_key"),
    )


def _union(spark, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_per_column(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One pass over a table: each row yields the names of the rules it breaks."""
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(F.col(primary_key(table)).cast("long").alias("row_key"), broken.alias("_rules"))
        .where(F.size("_rules") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "row_key")
    )


def not_null_rules(table: str) -> list[tuple[str, F.Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(table, ())]


def enum_rules(table: str) -> list[tuple[str, F.Column]]:
    return [
        (f"enum:{column}", F.col(column).isNotNull() & ~is_one_of_ignoring_case(column, values))
        for (t, column), values in ENUMS.items()
        if t == table
    ]


def rating_rules(table: str) -> list[tuple[str, F.Column]]:
    if table != "product_reviews":
        return []
    low, high = RATING_RANGE
    return [("rating_range", F.col("rating").isNotNull() & ~F.col("rating").between(low, high))]


def length_rules(table: str) -> list[tuple[str, F.Column]]:
    rules = [(f"length:{c}", F.char_length(c) > limit) for (t, c), limit in CHAR_LIMITS.items() if t == table]
    rules += [(f"length:{c}", F.octet_length(c) > limit) for (t, c), limit in BYTE_LIMITS.items() if t == table]
    return rules


def _json_validator():
    """A self-contained validator, so executors need nothing of this package to run it.

    Python's parser is strict where RFC 8259 is (one value, no trailing text, no NaN, no
    leading zeros, no raw control characters) and, unlike Spark's variant parser, accepts
    repeated names. Numbers stay text, so their length doesn't matter. Values nested too deep
    for that parser are checked token by token. Each distinct text of a batch is parsed once.
    """

    def valid(values: pd.Series) -> pd.Series:
        import json
        import re

        token = re.compile(
            r"""[ \t\n\r]*(?:([\[\]{},:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")"""
            r"""|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"""
        )

        def reject(name: str):
            raise ValueError(f"{name} is not JSON")

        def well_nested(text: str) -> bool:
            text = text.rstrip(" \t\n\r")
            at, opened, expected = 0, [], "value"
            while at < len(text):
                found = token.match(text, at)
                if not found or expected == "end":
                    return False
                at, mark, inside = found.end(), found[1], opened[-1] if opened else None
                if mark in ("[", "{") and expected in ("value", "value or ]"):
                    opened.append(mark)
                    expected = "value or ]" if mark == "[" else "name or }"
                    continue
                if mark == ":" and expected == ":":
                    expected = "value"
                    continue
                if mark == "," and expected == "more":
                    expected = "value" if inside == "[" else "name"
                    continue
                if found[2] and expected in ("name", "name or }"):
                    expected = ":"
                    continue
                if mark in ("]", "}"):
                    if inside != {"]": "[", "}": "{"}[mark] or expected not in ("more", f"value or {mark}", f"name or {mark}"):
                        return False
                    opened.pop()
                elif mark or expected not in ("value", "value or ]"):
                    return False
                expected = "more" if opened else "end"
            return expected == "end"

        def ok(text: str) -> bool:
            try:
                json.loads(text, parse_constant=reject, parse_int=str, parse_float=str)
            except RecursionError:
                return well_nested(text)
            except ValueError:
                return False
            return True

        return values.map({text: ok(text) for text in values.dropna().unique()}).astype("object")

    return valid


is_valid_json = F.pandas_udf(_json_validator(), BooleanType())


def json_rules(table: str) -> list[tuple[str, F.Column]]:
    return [("json", F.col(c).isNotNull() & ~is_valid_json(F.col(c))) for t, c in JSON_COLUMNS if t == table]


def row_rules(table: str, include_json: bool = True) -> list[tuple[str, F.Column]]:
    """All rules decided by a single row: not-null, enum, rating range, length and JSON."""
    rules = not_null_rules(table) + enum_rules(table) + rating_rules(table) + length_rules(table)
    if include_json:
        rules += json_rules(table)
    return rules


def _row_check(tables: Mapping[str, DataFrame], names: Iterable[str], rules_for, distinct: bool = True) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession if tables else None
    parts = []
    for name in names:
        rules = rules_for(name)
        if rules and name in tables:
            parts.append(_rule_per_column(tables[name], name, rules))
    out = _union(spark, parts)
    return out.distinct() if distinct else out


def check_not_null(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """NULLs in required columns; repeated identical rows give one result row."""
    return _row_check(tables, [t for t in TABLE_NAMES if t in REQUIRED], not_null_rules, distinct)


def check_enums(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Enum values outside their lists, compared ignoring letter case; NULL is not reported."""
    return _row_check(tables, sorted({t for t, _ in ENUMS if t in TABLE_NAMES}), enum_rules, distinct)


def check_rating_range(product_reviews: DataFrame, distinct: bool = True) -> DataFrame:
    """Reviews whose non-NULL rating lies outside 1 to 5."""
    return _row_check({"product_reviews": product_reviews}, ["product_reviews"], rating_rules, distinct)


def check_types(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Text longer than its column allows, in characters or (for long text) UTF-8 bytes."""
    names = sorted({t for t, _ in CHAR_LIMITS} | {t for t, _ in BYTE_LIMITS})
    return _row_check(tables, [t for t in TABLE_NAMES if t in names], length_rules, distinct)


def check_json(payments: DataFrame, distinct: bool = True) -> DataFrame:
    """Gateway responses that are not one complete, valid JSON text."""
    return _row_check({"payments": payments}, ["payments"], json_rules, distinct)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, plus a NULL row_key where any key is NULL.

    Nearly every key is the only one of its value, so counting before the shuffle would save
    nothing and hold a whole file's keys in memory.
    """
    parts = []
    spark = None
    for name in TABLE_NAMES:
        if name not in tables:
            continue
        df = tables[name]
        spark = df.sparkSession
        key = primary_key(name)
        keys = df.select(F.col(key).cast("long").alias("row_key")).repartition(key_tasks(df, KEY_BYTES_PER_TASK), "row_key")
        counts = keys.groupBy("row_key").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counts.where(F.col("row_key").isNull() | (F.col("n") > 1)).select(
                F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "row_key"
            )
        )
    return _union(spark, parts)


def _key_expr(df: DataFrame, column: str) -> F.Column:
    is_text = df.schema[column].dataType.typeName() == "string"
    return text_key(column) if is_text else F.col(column)


def check_unique(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Every member of a collision on one of the unique keys; NULL keys never collide."""
    parts = []
    spark = None
    for name, columns in UNIQUE_KEYS:
        if name not in tables:
            continue
        df = tables[name]
        spark = df.sparkSession
        keys = [_key_expr(df, c).alias(f"_k{i}") for i, c in enumerate(columns)]
        present = None
        for c in columns:
            present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
        rows = df.where(present).select(F.col(primary_key(name)).cast("long").alias("row_key"), *keys)
        key_names = [f"_k{i}" for i in range(len(columns))]
        shared = rows.groupBy(*key_names).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
        members = rows.join(shared, key_names, "left_semi")
        parts.append(
            members.select(
                F.lit(name).alias("table_name"),
                F.lit("unique:" + ",".join(columns)).alias("rule"),
                "row_key",
            )
        )
    out = _union(spark, parts)
    return out.distinct() if distinct else out


def missing_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL values (``_v``) of a child column that match no parent key, each once.

    Child values and parent keys are grouped together, which takes less memory than sorting both
    for a join; partial aggregation absorbs hot values.
    """
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_v"), F.lit(False).alias("_known"))
    keys = parent.select(F.col(parent_key).alias("_v"), F.lit(True).alias("_known"))
    return values.union(keys).groupBy("_v").agg(F.bool_or("_known").alias("_known")).where(~F.col("_known")).select("_v")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key.

    The missing values, usually few, pick the rows. They are shuffled on their own, so adaptive
    execution knows how few they are and needn't sort the child rows to find them.
    """
    missing = missing_values(child, column, parent, parent_key).hint("rebalance")
    return child.join(missing, child[column] == missing["_v"], "left_semi")


def check_foreign_keys(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Child rows with a non-NULL reference to a missing parent, over every relationship."""
    parts = []
    spark = None
    for rel in RELATIONSHIPS:
        if rel.child not in tables or rel.parent not in tables:
            continue
        spark = tables[rel.child].sparkSession
        bad = orphans(tables[rel.child], rel.column, tables[rel.parent], rel.parent_key)
        parts.append(_violations(bad, rel.child, f"fk:{rel.column}"))
    out = _union(spark, parts)
    return out.distinct() if distinct else out


CHECKS = (
    "check_not_null",
    "check_primary_keys",
    "check_unique",
    "check_foreign_keys",
    "check_enums",
    "check_rating_range",
    "check_types",
    "check_json",
)


def all_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The union of every check over one snapshot, one row per (table, rule, row key).

    Every rule decided by a row alone (required columns, enums, rating range, lengths, JSON)
    is evaluated in one pass per table rather than one pass per check, and the checks skip
    their own de-duplication; one distinct over the union does it once.
    """
    spark = next(iter(tables.values())).sparkSession
    row_level = _row_check(tables, [t for t in TABLE_NAMES if t in tables], row_rules, distinct=False)
    parts = [
        row_level,
        check_primary_keys(tables),
        check_unique(tables, distinct=False),
        check_foreign_keys(tables, distinct=False),
    ]
    return _union(spark, parts).distinct()


def rule_counts(violations: DataFrame) -> DataFrame:
    """Violations per table and rule family (the rule up to its first ':')."""
    return violations.groupBy("table_name", F.split("rule", ":").getItem(0).alias("check"), "rule").agg(
        F.count(F.lit(1)).alias("violations")
    )


def normalize_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct raw enum spelling with its declared spelling (or NULL) and row count."""
    parts = []
    for table, column in (key for key in ENUMS if key[0] in TABLE_NAMES):
        df = tables[table]
        parts.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                canonical_enum(F.col("raw_value"), table, column).alias("canonical"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
