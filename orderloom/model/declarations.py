"""The vocabulary in which tables are declared.

Parquet enforces none of these rules. Load and audit jobs read the declarations and do.
"""

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column. ``default`` is a SQL expression for records that omit it."""

    name: str
    type: DataType
    optional: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition that no row may make false. A failure is blamed on ``column``."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class UniqueKey:
    """Columns whose values identify a row."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose values must occur in ``parent``, under the same names unless ``refers_to`` is given."""

    name: str
    columns: tuple[str, ...]
    parent: str
    refers_to: tuple[str, ...] | None = None

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return self.refers_to or self.columns


@dataclass(frozen=True)
class Table:
    """A table whose first field is its id."""

    name: str
    fields: tuple[Field, ...]
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[CheckConstraint, ...] = ()

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Every column is read as nullable, so that a missing value can be found and reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )
