"""Context metadata attached to every record: destination, sender identity and custom properties."""

from __future__ import annotations

import socket
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_COLUMNS = ("destination_key", "role_name", "role_instance")


@dataclass(frozen=True)
class Context:
    """Context metadata for a run, validated on construction so that errors surface before any data is read.

    :param destination_key: identifies the destination of the records; required
    :param role_name: the sender's role; defaults to the hostname
    :param role_instance: the sender's instance name; defaults to the hostname
    :param custom_properties: ``name=value`` entries, split on the first ``=``; the last value is used
        for duplicate names
    """

    destination_key: str
    role_name: str | None = None
    role_instance: str | None = None
    custom_properties: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.destination_key:
            raise ValueError("a destination key is required")
        for entry in self.custom_properties:
            if "=" not in entry:
                raise ValueError(
                    f"custom property {entry!r} is not of the form name=value"
                )


def with_context(records: DataFrame, context: Context) -> DataFrame:
    """Add the context columns and merge the custom properties into ``properties``.

    The hostname comes from the ``hostname`` column if it exists, and otherwise from the machine
    running the driver.
    """
    has_hostname = "hostname" in records.columns
    hostname = F.col("hostname") if has_hostname else F.lit(socket.gethostname())
    custom_props = dict(entry.split("=", 1) for entry in context.custom_properties)
    custom_map = F.create_map(
        *(F.lit(text) for entry in custom_props.items() for text in entry)
    )
    record_props = _record_properties(records)
    return records.withColumns(
        {
            "destination_key": F.lit(context.destination_key),
            "role_name": F.lit(context.role_name) if context.role_name else hostname,
            "role_instance": (
                F.lit(context.role_instance) if context.role_instance else hostname
            ),
            "properties": (
                merge_properties(record_props, custom_map)
                if custom_props
                else record_props
            ),
        }
    )


def merge_properties(record_props: Column, custom_props: Column) -> Column:
    """Merge two property maps. Non-null values in ``record_props`` take precedence on key conflicts."""
    return F.map_zip_with(
        record_props, custom_props, lambda _, value, default: F.coalesce(value, default)
    )


def parse_custom_properties(entries: Column) -> Column:
    """Parse an array of ``name=value`` entries into a map, following the rules in :class:`Context`."""

    def add_entry(properties: Column, entry: Column) -> Column:
        parts = F.split(entry, "=", 2)
        return merge_properties(F.create_map(parts[0], F.get(parts, 1)), properties)

    return F.coalesce(
        F.aggregate(F.array_compact(entries), _empty_properties(), add_entry),
        _empty_properties(),
    )


def _record_properties(records: DataFrame) -> Column:
    return (
        F.col("properties") if "properties" in records.columns else _empty_properties()
    )


def _empty_properties() -> Column:
    return F.create_map().cast("map<string, string>")
