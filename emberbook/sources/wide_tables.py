"""Versioned storage for wide tables whose columns are defined by the field catalogue."""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from emberbook.functions.text import folder_name_from_str
from emberbook.operators.pivot import TEXT_SUFFIX, PivotLayout
from emberbook.sources.files import Location
from emberbook.workspace import run_concurrently

TYPE_TABLE_PREFIX = "INST_"
MANIFEST = "_tables.json"

_VERSION = re.compile(r"version-([0-9]{6,})")


@dataclass(frozen=True)
class WideTable:
    """A pivoted table with its original name and label-to-column mapping.

    Storage may be case-insensitive or reject some characters in names, so the original names
    are stored as metadata.
    """

    name: str
    layout: PivotLayout
    rows: DataFrame

    def spelling(self, column: str) -> str:
        """Return a column's original name, before name collisions were resolved."""
        return self._spellings.get(column, column)

    def columns_by_spelling(self) -> dict[str, str]:
        """Map original names to columns. On collision, prefer key, then value, then text columns."""
        key_columns = {
            name: name for name in self.rows.columns[1:] if name not in self._spellings
        }
        return {
            original_name: name for name, original_name in self._spellings.items()
        } | key_columns

    @cached_property
    def _spellings(self) -> dict[str, str]:
        text_labels = {
            name: label + TEXT_SUFFIX
            for label, name in self.layout.text_columns.items()
        }
        return text_labels | {
            name: label for label, name in self.layout.value_columns.items()
        }


@dataclass(frozen=True)
class TypeTableStore:
    """A versioned store with one table per equipment type, named ``INST_<type code>``.

    Versions are immutable and committed by writing their manifest, so readers always see a
    complete set of tables, even during a refresh or after an interrupted one.
    """

    folder: Location

    @property
    def leases(self) -> Location:
        return self.folder / "_runs"

    def current_version(self) -> Location | None:
        """Return the latest committed version's folder (one subfolder per table), if any."""
        versions = map(self._version, sorted(self._numbers(), reverse=True))
        return next(
            (version for version in versions if (version / MANIFEST).exists()), None
        )

    def tables(self) -> list[WideTable]:
        """Load the tables in the current version."""

        def load_table(name: str, layout: dict, schema: dict) -> WideTable:
            reader = self.folder.spark.read.schema(StructType.fromJson(schema))
            return WideTable(
                name, PivotLayout(**layout), reader.parquet(_table_path(version, name))
            )

        version = self.current_version()
        entries = json.loads((version / MANIFEST).read_text()) if version else []
        return [load_table(**entry) for entry in entries]

    def publish(self, builders: Iterable[Callable[[], WideTable]]) -> None:
        """Build and write tables concurrently as a new version. The caller must hold the lease."""

        def write_table(build: Callable[[], WideTable]) -> dict:
            table = build()
            table.rows.write.parquet(_table_path(version, table.name))
            schema = table.rows.schema.jsonValue()
            return {
                "name": table.name,
                "layout": asdict(table.layout),
                "schema": schema,
            }

        version = self._version(max(self._numbers(), default=0) + 1)
        entries = run_concurrently(
            self.folder.spark, [partial(write_table, build) for build in builders]
        )
        (version / MANIFEST).write_whole(json.dumps(entries))

    def _numbers(self) -> list[int]:
        matches = (_VERSION.fullmatch(entry.name) for entry in self.folder.children())
        return [int(match[1]) for match in matches if match]

    def _version(self, number: int) -> Location:
        return self.folder / f"version-{number:06d}"


def _table_path(version: Location, table_name: str) -> str:
    return (version / folder_name_from_str(table_name)).path
