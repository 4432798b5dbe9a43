"""Feed definitions: source endpoints and the mappings from their records to warehouse rows.

Each class is validated on construction, so a job with invalid configuration fails before it
reads any data.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from feedmill.functions.transformations import Transformation, validate_transformation
from feedmill.functions.value_types import VALUE_TYPES

# Placeholder for the id in a URL template. As a source field, it resolves to the requested id.
REQUEST_ID = "<id>"


def _validate_name(name: str, kind: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name or ""):
        raise ValueError(
            f"{kind} {name!r} must be a letter followed by letters, digits or underscores"
        )


def _validate_unique(names: Iterable[str], error_prefix: str) -> None:
    if duplicates := sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ):
        raise ValueError(f"{error_prefix} more than once: {duplicates}")


@dataclass(frozen=True)
class Field:
    """Mapping from a source field to a target column."""

    source: str
    target: str
    value_type: str
    is_key: bool = False
    transformation: Transformation | None = None

    def __post_init__(self) -> None:
        _validate_name(self.target, "column")
        if not self.source:
            raise ValueError(f"column {self.target!r} has no source field")
        if self.value_type not in VALUE_TYPES:
            raise ValueError(
                f"unknown value type {self.value_type!r}; the known ones are {sorted(VALUE_TYPES)}"
            )
        if self.source == REQUEST_ID and self.value_type != "bigint":
            raise ValueError(f"{REQUEST_ID} is a bigint, not a {self.value_type}")
        if self.is_key and VALUE_TYPES[self.value_type].is_list:
            raise ValueError(f"the list {self.target!r} cannot be part of a key")
        if self.transformation is not None:
            validate_transformation(self.transformation, self.value_type)

    @property
    def column_type(self) -> str:
        """The Spark type of the field before its transformation."""
        return VALUE_TYPES[self.value_type].column_type


@dataclass(frozen=True)
class Mapping:
    """Mapping from the records of ``feed`` to the columns of ``table``.

    Loads are keyed by the ``is_key`` fields. ``unique_field`` is the single column that the catalog
    declares unique. It is coarser than the load key for feeds that return multiple records per request.
    """

    feed: str
    table: str
    unique_field: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        _validate_name(self.feed, "feed")
        _validate_name(self.table, "table")
        _validate_unique(self.columns, f"feed {self.feed!r} fills columns")
        _validate_unique(
            [field.source for field in self.fields], f"feed {self.feed!r} reads fields"
        )
        self._check_known([self.unique_field], self.columns, "columns")
        if not self.keys:
            raise ValueError(f"feed {self.feed!r} has no key field")

    @property
    def columns(self) -> list[str]:
        return [field.target for field in self.fields]

    @property
    def keys(self) -> list[str]:
        return [field.target for field in self.fields if field.is_key]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [field.target for field in self.fields if not field.is_key]

    def keyed_by(self, *columns: str) -> "Mapping":
        """Return a copy with ``columns`` as the key."""
        self._check_known(columns, self.columns, "columns")
        return replace(
            self,
            fields=tuple(
                replace(field, is_key=field.target in columns) for field in self.fields
            ),
        )

    def without(self, *sources: str) -> "Mapping":
        """Return a copy without the given source fields."""
        self._check_known(
            sources, [field.source for field in self.fields], "source fields"
        )
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.source not in sources),
        )

    def with_fields(self, *fields: Field) -> "Mapping":
        """Return a copy with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))

    def with_transformations(
        self, transformations: dict[str, Transformation | None]
    ) -> "Mapping":
        """Return a copy with the given ``transformations``, which are keyed by source field."""
        self._check_known(
            transformations, [field.source for field in self.fields], "source fields"
        )
        fields = [
            replace(f, transformation=transformations.get(f.source, f.transformation))
            for f in self.fields
        ]
        return replace(self, fields=tuple(fields))

    def _check_known(
        self, names: Iterable[str], valid_names: list[str], kind: str
    ) -> None:
        if unknown := [name for name in names if name not in valid_names]:
            raise ValueError(f"feed {self.feed!r} has no {kind} {unknown}")


@dataclass(frozen=True)
class Feed:
    """A service endpoint. ``id_source`` is the ``table.column`` that supplies values for ``<id>`` in ``url``."""

    mapping: Mapping
    priority: int
    url: str
    package_size: int
    id_source: str | None = None

    def __post_init__(self) -> None:
        if type(self.package_size) is not int or self.package_size < 1:
            raise ValueError(
                f"feed {self.name!r} needs a positive package size, not {self.package_size!r}"
            )
        if self.templated and not re.fullmatch(r"\w+\.\w+", self.id_source or ""):
            raise ValueError(
                f"feed {self.name!r} has {REQUEST_ID} in its URL and needs a table.column for the ids"
            )

    @property
    def name(self) -> str:
        return self.mapping.feed

    @property
    def templated(self) -> bool:
        """Whether the feed is fetched once per id."""
        return REQUEST_ID in self.url


def group_by_table(mappings: Iterable[Mapping]) -> dict[str, list[Mapping]]:
    """Group mappings by target table. A table's mappings must have the same key and disjoint non-key columns."""
    mappings = list(mappings)
    _validate_unique([mapping.feed for mapping in mappings], "feeds are mapped")
    mappings_by_table = defaultdict(list)
    for mapping in mappings:
        mappings_by_table[mapping.table].append(mapping)
    for table, table_mappings in mappings_by_table.items():
        key_schemas = {
            frozenset((f.target, f.column_type) for f in mapping.fields if f.is_key)
            for mapping in table_mappings
        }
        if len(key_schemas) > 1:
            raise ValueError(f"the feeds of {table!r} disagree on its key")
        _validate_unique(
            [name for mapping in table_mappings for name in mapping.values],
            f"columns of {table!r} are filled",
        )
    return dict(mappings_by_table)
