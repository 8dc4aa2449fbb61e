"""Extract the fields defined by a log template, as columns or as a map."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.cutting import (
    VALUES_COLUMN,
    build_parsing_stages,
    end_of_line_marker,
)
from logloom.operators.rows import quoted_columns, compute_once
from logloom.operators.templates import (
    COMBINED,
    SERVER_DIALECT,
    Dialect,
    Template,
    as_template,
)

Conversion = Callable[[Column], Column]

# Building a map entry by entry is fastest, but above this limit the generated code grows too large.
_MAX_CODEGEN_ENTRIES = 2


@dataclass(frozen=True)
class VariableSet:
    """A set of variables: those in ``names``, or their complement if ``others`` is true."""

    names: frozenset[str] = frozenset()
    others: bool = False

    def __contains__(self, name: str) -> bool:
        return (name in self.names) != self.others

    def holds(self, name: Column) -> Column:
        return name.isin(*sorted(self.names)) != self.others


ALL_VARIABLES = VariableSet(others=True)


class Fields(ABC):
    """Column expressions that read a line's fields from the array added by :meth:`cut`."""

    def __init__(self, literals: Sequence[Column], dialect: Dialect) -> None:
        self._stages = build_parsing_stages(literals, dialect)
        self.matched = F.isnotnull(VALUES_COLUMN)

    @abstractmethod
    def __contains__(self, name: str) -> bool:
        """Return whether any line can contain the variable."""

    @abstractmethod
    def __getitem__(self, name: str) -> Column:
        """Return a variable's value, or null if the template lacks it or the line doesn't match."""

    @abstractmethod
    def map_of(self, variables: VariableSet, convert: Conversion) -> Column:
        """Build a map of the given variables, omitting those that are absent or null after ``convert``."""

    def as_map(self) -> Column:
        """Return all of the line's variables as a name-to-value map."""
        return self.map_of(ALL_VARIABLES, lambda value: value)

    def cut(self, lines_df: DataFrame) -> DataFrame:
        """Parse the ``line`` column and add the array of decoded values."""
        return reduce(compute_once, self._stages, lines_df)

    def matching(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines with :meth:`cut` and drop those that don't match."""
        return self.cut(lines_df).filter(self.matched)


class TemplateFields(Fields):
    """Field expressions for lines that share a single template."""

    def __init__(self, template: Template) -> None:
        leading_literal, *delimiters = template.literals
        literals = [
            F.lit(leading_literal),
            *(F.lit(text) if text else end_of_line_marker() for text in delimiters),
        ]
        super().__init__(literals, template.dialect)
        self._places = template.places

    def __contains__(self, name: str) -> bool:
        return name in self._places

    def __getitem__(self, name: str) -> Column:
        return (
            F.get(VALUES_COLUMN, self._places[name])
            if name in self
            else F.lit(None).cast("string")
        )

    def map_of(self, variables: VariableSet, convert: Conversion) -> Column:
        positions = {
            name: position
            for name, position in self._places.items()
            if name in variables
        }
        if len(positions) > _MAX_CODEGEN_ENTRIES:
            return _build_map_by_position(
                F.map_from_arrays(F.lit([*positions]), F.lit([*positions.values()])),
                convert,
            )
        empty_map = F.map_from_arrays(
            F.array().cast("array<string>"), F.array_repeat(convert(F.lit("")), 0)
        )
        values = {name: convert(self[name]) for name in positions}
        entries = [
            F.when(value.isNull(), empty_map).otherwise(
                F.create_map(F.lit(name), value)
            )
            for name, value in values.items()
        ]
        return F.map_concat(*entries) if entries else empty_map


class PerRowFields(Fields):
    """Field expressions for lines with a per-row template, stored in the :attr:`layout` column.

    Templates are treated as data, so one plan and one pass handle any number of them. Variable
    positions are resolved once per template, in its layout, so lookups must be declared up front.

    :param field_count: the number of fields in the longest template
    :param names: the variables that can be looked up individually
    :param variable_sets: the sets of variables that can be extracted as maps
    """

    def __init__(
        self,
        field_count: int,
        names: frozenset[str],
        variable_sets: tuple[VariableSet, ...],
    ) -> None:
        literals = [
            F.get("layout.literals", position) for position in range(field_count + 1)
        ]
        super().__init__(
            [F.coalesce(literal, F.lit("")) for literal in literals], SERVER_DIALECT
        )
        self._names = sorted(names)
        self._sets = variable_sets

    def __contains__(self, name: str) -> bool:
        return name in self._names

    def __getitem__(self, name: str) -> Column:
        return F.get(VALUES_COLUMN, F.get("layout.places", self._names.index(name)))

    def map_of(self, variables: VariableSet, convert: Conversion) -> Column:
        return _build_map_by_position(
            F.get("layout.sets", self._sets.index(variables)), convert
        )

    @cached_property
    def layout(self) -> Column:
        """A struct of the literals and variable positions in a source's ``log_format``."""
        names = F.regexp_extract_all(_log_format(), F.lit(SERVER_DIALECT.variable), 1)

        def resolve_literal(text: Column, position: Column) -> Column:
            return F.when(
                (text == "") & (position > 0), end_of_line_marker()
            ).otherwise(text)

        def find_last_position(name: Column) -> Column:
            return (F.size(names) - F.array_position(F.reverse(names), name)).cast(
                "int"
            )

        def build_position_map(variables: VariableSet) -> Column:
            selected_names = F.array_distinct(F.filter(names, variables.holds))
            return F.map_from_arrays(
                selected_names, F.transform(selected_names, find_last_position)
            )

        requested_names = F.lit(self._names).cast("array<string>")
        positions = F.transform(
            requested_names,
            lambda name: F.when(
                F.array_contains(names, name), find_last_position(name)
            ),
        )
        return F.struct(
            F.transform(
                F.split(_log_format(), SERVER_DIALECT.variable), resolve_literal
            ).alias("literals"),
            positions.alias("places"),
            F.array(*map(build_position_map, self._sets)).alias("sets"),
        ).alias("layout")


@lru_cache(maxsize=64)
def fields_of(template: Template | str | None) -> Fields:
    """Return a template's field expressions, cached because they are slow to build."""
    return TemplateFields(as_template(template))


def per_row_fields(
    field_count: int,
    names: frozenset[str] = frozenset(),
    variable_sets: tuple[VariableSet, ...] = (ALL_VARIABLES,),
) -> PerRowFields:
    """Return a cached :class:`PerRowFields` for templates with up to ``field_count`` fields."""
    return _cached_per_row_fields(field_count, names, variable_sets)


def max_field_count(settings_df: DataFrame) -> int:
    """Return the maximum number of fields in any ``log_format`` in the settings."""
    return (
        settings_df.select(
            F.max(F.regexp_count(_log_format(), F.lit(SERVER_DIALECT.variable)))
        ).first()[0]
        or 0
    )


_cached_per_row_fields = lru_cache(maxsize=64)(PerRowFields)


def extract_fields(
    lines_df: DataFrame,
    template: Template | str | None = None,
    *,
    prefix: str = "",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add one string column per template variable, named ``<prefix><variable>``.

    Unmatched lines are dropped by default. With ``keep_unmatched``, they are kept with null fields
    and ``matched`` set to false.
    """
    fields = fields_of(template)
    field_cols = [
        fields[name].alias(prefix + name) for name in as_template(template).places
    ]
    if keep_unmatched:
        return fields.cut(lines_df).select(
            *quoted_columns(lines_df), fields.matched.alias("matched"), *field_cols
        )
    return fields.matching(lines_df).select(*quoted_columns(lines_df), *field_cols)


def extract_field_map(
    lines_df: DataFrame, template: Template | str | None = None
) -> DataFrame:
    """Return the matching lines with a ``fields`` map from variable name to value."""
    fields = fields_of(template)
    return fields.matching(lines_df).select(
        *quoted_columns(lines_df), fields.as_map().alias("fields")
    )


def matching_lines(
    lines_df: DataFrame, template: Template | str | None = None
) -> DataFrame:
    """Return the lines that match the template, unchanged."""
    return fields_of(template).matching(lines_df).select(*quoted_columns(lines_df))


def _build_map_by_position(positions: Column, convert: Conversion) -> Column:
    values = F.transform_values(
        positions, lambda _, position: convert(F.get(VALUES_COLUMN, position))
    )
    return F.map_filter(values, lambda _, value: value.isNotNull())


def _log_format() -> Column:
    """Return a source's template, falling back to the default format if it is null or empty."""
    return F.when(F.col("log_format") != "", F.col("log_format")).otherwise(COMBINED)
