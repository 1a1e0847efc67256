"""An append-only Parquet table that assigns sequential IDs to its entries."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabulark import storage
from tabulark.frames import col, create_local_df
from tabulark.operators.ordered import OrderedGroups
from tabulark.operators.reshape import conform_to_schema
from tabulark.sources.sinks import append_part, read_part_metadata

# Part names encode the maximum ID and the source key range, so appends can prune parts without reading them.
_PART_NAME_PATTERN = re.compile(
    r"to_(?P<last_id>-?\d+)(?:_keys_(?P<low>-?\d+)_(?P<high>-?\d+))?_[0-9a-f]{32}"
)


@dataclass(frozen=True)
class SequencedLog:
    """A single-writer log at ``path``.

    ``id_column`` holds the sequential ID, and the integer ``source_key`` identifies each entry's source row. Appends
    are idempotent: rerunning a job or replaying a micro-batch adds no entries and changes no IDs.
    """

    spark: SparkSession
    path: str
    schema: str
    id_column: str
    source_key: str

    def read(self) -> DataFrame:
        """Return all entries. A missing log is treated as empty; a corrupt log raises an error on read."""
        return self._read(self._parts(lambda _: True))

    def start_from(self, entries: DataFrame) -> None:
        """Seed the log with ``entries``, preserving their IDs. Does nothing if the log already has entries."""
        if self._last_id() is None:
            seed_df = conform_to_schema(entries, self.schema)
            key = col(self.source_key)
            last_id, min_key, max_key = seed_df.agg(
                F.max(col(self.id_column)), F.min(key), F.max(key)
            ).first()
            if last_id is not None:
                self._add(seed_df, last_id, min_key, max_key)

    def unlogged(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not yet logged. Only parts that overlap its key range are read."""
        key = col(self.source_key)
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return df
        parts = self._parts(
            lambda match: bool(match["low"])
            and int(match["low"]) <= max_key
            and min_key <= int(match["high"])
        )
        logged_keys = (
            self._read(parts).filter(key.between(min_key, max_key)).select(key)
        )
        return df.join(logged_keys, self.source_key, "left_anti") if parts else df

    def append(self, df: DataFrame, order: Sequence[str]) -> None:
        """Append the unlogged rows of ``df``, assigning consecutive IDs in ``order`` after the current maximum ID.

        Source keys in ``df`` must be unique. The input is staged because assigning IDs reads it several times.
        """
        with storage.scratch_space():
            new_df = self.unlogged(storage.stage(df))
            key = col(self.source_key)
            n_new, min_key, max_key = new_df.agg(
                count("*"), F.min(key), F.max(key)
            ).first()
            if n_new:
                last_id = self._last_id() or 0
                numbered = OrderedGroups.of(new_df, [], order, n_rows=n_new).numbered(
                    self.id_column, start=last_id + 1
                )
                self._add(
                    conform_to_schema(numbered.frame(), self.schema),
                    last_id + n_new,
                    min_key,
                    max_key,
                )

    def _add(
        self, entries: DataFrame, last_id: int, min_key: int | None, max_key: int | None
    ) -> None:
        key_range = "" if min_key is None else f"_keys_{min_key}_{max_key}"
        append_part(entries, self.path, f"to_{last_id}{key_range}_{uuid.uuid4().hex}")

    def _last_id(self) -> int | None:
        """Return the maximum ID from the latest complete part's name and any externally written files."""
        matches = sorted(
            filter(None, map(_PART_NAME_PATTERN.fullmatch, self._names())),
            key=lambda match: -int(match["last_id"]),
        )
        max_part_id = next(
            (int(match["last_id"]) for match in matches if self._is_complete(match[0])),
            None,
        )
        external_parts = self._parts(lambda _: False)
        max_external_id = (
            self._read(external_parts).agg(F.max(col(self.id_column))).first()[0]
            if external_parts
            else None
        )
        return max(
            (value for value in (max_part_id, max_external_id) if value is not None),
            default=None,
        )

    def _parts(self, predicate: Callable[[re.Match], bool]) -> list[str]:
        """List the complete parts that satisfy ``predicate``, plus all parts whose names don't match the pattern."""
        matches = {name: _PART_NAME_PATTERN.fullmatch(name) for name in self._names()}
        return [
            name
            for name, match in matches.items()
            if not match or (predicate(match) and self._is_complete(name))
        ]

    def _names(self) -> list[str]:
        return [
            name
            for name in storage.list_dir(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]

    def _is_complete(self, name: str) -> bool:
        return read_part_metadata(self.spark, f"{self.path}/{name}") is not None

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.schema(self.schema).parquet(
            *[f"{self.path}/{name}" for name in parts]
        )
