"""Table specifications that configure the stage and warehouse loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# The loads add these columns to stored tables, so source tables cannot use their names.
RESERVED_COLUMNS = frozenset(
    """action attempt differs_from fault from_text is_active loaded_in quarantined reason
    run_number run_time valid_from valid_to""".split()
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to Spark types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, kw_only=True, eq=False)
class Table:
    """A table's schema and row validation rules.

    No column may be null, ``non_negative`` columns may not be below zero, and each of ``rules``
    (a name and a SQL condition) must be true.
    """

    name: str
    columns: Mapping[str, str]
    non_negative: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in (self.name, *self.schema, *self.rules):
            if not (name.isascii() and name.isidentifier()) or name.startswith("_"):
                raise ValueError(f"{self.name}: {name!r} is not a plain name")
        self._require(self.non_negative)

    def _require(self, names: Iterable[str | None]) -> None:
        if missing := [name for name in names if name and name not in self.columns]:
            raise ValueError(f"{self.name} has no column {', '.join(missing)}")

    @property
    def schema(self) -> dict[str, str]:
        """The names and types of all columns read from the source."""
        return dict(self.columns)

    def types(self, *names: str) -> dict[str, str]:
        """Return the given columns mapped to their types."""
        schema = self.schema
        return {name: schema[name] for name in names}

    @property
    def checks(self) -> dict[str, str]:
        """The SQL conditions that a valid row meets, in column order, keyed by failure reason."""
        checks = {}
        for name, dtype in self.columns.items():
            checks[f"{name}:null"] = f"`{name}` IS NOT NULL"
            if dtype in ("float", "double"):
                checks[f"{name}:nan"] = f"NOT isnan(`{name}`)"
            if name in self.non_negative:
                checks[f"{name}:negative"] = f"`{name}` >= 0"
        return checks | {name: f"({rule}) IS TRUE" for name, rule in self.rules.items()}

    @property
    def is_valid(self) -> str:
        """All checks as one SQL condition, in a form that allows predicate pushdown."""
        return " AND ".join(self.checks.values())


@dataclass(frozen=True, kw_only=True, eq=False)
class TextFeed(Table):
    """A feed of additional fact rows delivered as raw text, each with a unique ``line_id``."""

    line_id: str

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require([self.line_id])


@dataclass(frozen=True, kw_only=True, eq=False)
class Feed(Table):
    """A source table with a change timestamp and an optional delivery timestamp."""

    changed_at: str
    delivered_at: str | None = "load_dttm"

    def __post_init__(self) -> None:
        super().__post_init__()
        if conflicts := RESERVED_COLUMNS.intersection(self.schema):
            raise ValueError(
                f"{self.name}: the loads use the names {sorted(conflicts)} themselves"
            )
        self._require([self.changed_at])
        if self.columns[self.changed_at] != "timestamp_ntz":
            raise ValueError(f"{self.name}: {self.changed_at} must be a timestamp_ntz")

    @property
    def delivery(self) -> tuple[str, ...]:
        """The delivery timestamp column as a tuple, empty if the source has none."""
        return (self.delivered_at,) if self.delivered_at else ()

    @property
    def schema(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(self.delivery, "timestamp_ntz")}


@dataclass(frozen=True, kw_only=True, eq=False)
class Dimension(Feed):
    """A feed with one row for each state of a business key."""

    key: str
    attributes: tuple[str, ...]

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require([self.key, *self.attributes])
        if not self.attributes:
            raise ValueError(f"{self.name} tracks no attribute")

    @property
    def details(self) -> tuple[str, ...]:
        """The columns other than the key and change timestamp, in schema order."""
        return tuple(
            name for name in self.columns if name not in (self.key, self.changed_at)
        )

    @property
    def tie_break(self) -> tuple[str, ...]:
        """Tie-breaker columns for rows with the same key and change timestamp (highest wins)."""
        return (*self.delivery, *self.details)


@dataclass(frozen=True, kw_only=True, eq=False)
class Scd1Dimension(Dimension):
    """Keeps only the last delivered state of each key (slowly changing dimension, type 1)."""


@dataclass(frozen=True, kw_only=True, eq=False)
class HistoryDimension(Dimension):
    """Keeps a version for each state of a key (slowly changing dimension, type 2).

    A row whose ``active_flag`` is false is a soft delete. It closes the key permanently unless
    ``reopen`` is set. A late-arriving change (older than the stored version) is not applied
    unless ``restate`` is set, in which case the stored history is corrected.
    """

    surrogate_key: str
    active_flag: str | None = None
    reopen: bool = False
    restate: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require([self.active_flag])


@dataclass(frozen=True, kw_only=True, eq=False)
class Fact(Feed):
    """A feed of events.

    In the warehouse each of ``dates`` becomes a ``<name>_id`` date key, the business key of each
    of ``dimensions`` becomes the surrogate key of the version that was valid at ``changed_at``,
    and ``row_id``, if set, names a unique row ID column. An event with no matching version is
    quarantined permanently unless ``retry_unmatched`` is set, which retries it in each later run.
    Lines from a ``text_feed`` are parsed during staging and then treated like any other event.
    """

    dimensions: tuple[HistoryDimension, ...] = ()
    dates: tuple[str, ...] = ()
    row_id: str | None = None
    retry_unmatched: bool = False
    text_feed: TextFeed | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require([*self.dates, *(dimension.key for dimension in self.dimensions)])

    @property
    def lineage(self) -> dict[str, str]:
        """The column that identifies an event's source line in the text feed, if there is one."""
        return self.text_feed.types(self.text_feed.line_id) if self.text_feed else {}

    @property
    def measures(self) -> tuple[str, ...]:
        """The columns that are loaded into the warehouse unchanged."""
        replaced = {
            self.changed_at,
            *self.dates,
            *(parent.key for parent in self.dimensions),
        }
        return tuple(name for name in self.columns if name not in replaced)


def parents_of(table: Table) -> tuple[HistoryDimension, ...]:
    """Return the dimensions referenced by a table's foreign keys."""
    return table.dimensions if isinstance(table, Fact) else ()


def text_feed_of(table: Table) -> TextFeed | None:
    return table.text_feed if isinstance(table, Fact) else None
