"""Validate rows against a table's declared constraints before they are written.

Validation adds a ``reject_reason`` column that lists the failing columns and is null for valid rows.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.model.declarations import Field, ForeignKey, Table, UniqueKey
from orderloom.operators.frames import union_all
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables

REJECT_REASON = "reject_reason"


def get_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(REJECT_REASON).isNotNull())


def has_only_foreign_key_violations(table: Table) -> Column:
    """Return whether a rejected row would be valid if its parent rows existed."""
    fk_cols = sorted({key.columns[0] for key in table.foreign_keys})
    only_fk_failures = F.forall(
        F.split(REJECT_REASON, ","), lambda column: column.isin(fk_cols)
    )
    return only_fk_failures & ~reduce(
        or_, [F.col(column).isNull() for column in fk_cols], F.lit(False)
    )


def exceeds_max_length(field: Field, value: Column) -> Column:
    return (
        F.lit(False) if field.max_length is None else F.length(value) > field.max_length
    )


def select_parent_keys(parent: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Select the parent's key columns, renamed to match the child's foreign key columns."""
    return parent.select(*foreign_key.parent_columns).toDF(*foreign_key.columns)


def get_nonredundant_foreign_keys(table: Table) -> list[ForeignKey]:
    """Return the foreign keys that are not implied by a larger composite key to the same parent."""
    return [
        key
        for key in table.foreign_keys
        if not any(
            key.parent == other.parent and set(key.columns) < set(other.columns)
            for other in table.foreign_keys
        )
    ]


def get_minimal_unique_keys(table: Table) -> list[UniqueKey]:
    """Return the unique keys that are not implied by a unique key on a subset of their columns."""
    keys = table.unique_keys
    return [
        key
        for key in keys
        if not any(set(other.columns) < set(key.columns) for other in keys)
    ]


def validate_rows(
    df: DataFrame, table: Table, parents: Tables, exempt: Collection[str] = ()
) -> DataFrame:
    """Validate each row against the not-null, length, check and foreign key constraints of ``table``.

    ``parents`` holds the referenced tables, whose keys must be unique. Foreign keys to other tables are
    skipped, as are the ``exempt`` columns. The reject reason lists all failing columns in schema order.
    """
    violations = {
        field.name: [
            exceeds_max_length(field, F.col(field.name)),
            F.col(field.name).isNull() & (not field.optional),
        ]
        for field in table.fields
    }
    for check in table.checks:
        violations[check.column].append(~F.expr(check.condition))

    joined = df
    for key in get_nonredundant_foreign_keys(table):
        if key.parent in parents:
            parent_keys = select_parent_keys(parents[key.parent], key).withColumn(
                key.name, F.lit(True)
            )
            joined = joined.join(parent_keys, list(key.columns), "left")
            has_null = reduce(or_, [F.col(column).isNull() for column in key.columns])
            violations[key.columns[0]].append(F.col(key.name).isNull() & ~has_null)

    failed_cols = [
        F.when(reduce(or_, conditions), name)
        for name, conditions in violations.items()
        if name not in exempt
    ]
    return joined.select(
        *df.columns,
        F.nullif(F.concat_ws(",", *failed_cols), F.lit("")).alias(REJECT_REASON)
    )


def revalidate_rows(validated: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Run ``validate_rows`` on previously validated rows, preserving any existing reject reason."""
    revalidated = validate_rows(
        validated.withColumnRenamed(REJECT_REASON, "_earlier"), table, parents
    )
    return revalidated.withColumn(
        REJECT_REASON, F.coalesce("_earlier", REJECT_REASON)
    ).drop("_earlier")


def reject_duplicate_keys(
    validated: DataFrame,
    key_cols: Sequence[str],
    sequence_col: str,
    existing: DataFrame | None,
    reason: str,
) -> DataFrame:
    """Reject valid rows whose key is already in ``existing`` or in a valid row with a lower ``sequence_col``.

    ``sequence_col`` must be unique. Keys containing a null are never treated as duplicates.
    """
    occurrences = get_valid_rows(validated).select(
        *key_cols, F.col(sequence_col).alias("_first"), F.lit(False).alias("_stored")
    )
    if existing is not None:
        existing_matches = existing.join(
            occurrences.select(*key_cols).distinct(), list(key_cols), "left_semi"
        )
        occurrences = union_all(
            [
                occurrences,
                existing_matches.select(*key_cols, F.lit(True).alias("_stored")),
            ]
        )
    duplicate_keys = (
        occurrences.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.min("_first").alias("_first"),
            F.max("_stored").alias("_stored"),
            F.count("*").alias("_claims"),
        )
        .where(F.col("_claims") > 1)
    )
    is_duplicate = F.col("_stored") | (F.col(sequence_col) > F.col("_first"))
    return (
        validated.join(materialize(duplicate_keys), list(key_cols), "left")
        .withColumn(
            REJECT_REASON, F.coalesce(REJECT_REASON, F.when(is_duplicate, reason))
        )
        .select(validated.columns)
    )
