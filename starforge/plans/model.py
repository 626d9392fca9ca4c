"""Declarations of a star schema.

A ``Dimension`` says which input columns form its natural key, what it calls
them, which attributes it derives from them, and how its ids are assigned. A
``StarModel`` lists the dimensions and the fact and master-table columns. One
declaration drives both normalization (input rows -> dimensions + fact) and
denormalization (fact + dimensions -> one wide master row per fact row).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class Dimension:
    """One dimension table.

    name        table name, e.g. ``payment_type_dim``
    keys        natural-key columns of the input rows
    id_col      surrogate id column (64-bit)
    columns     output columns in order (renamed keys, attributes, id)
    renames     input column -> dimension column, for keys stored under another name
    attributes  derived columns, computed from the (renamed) key columns
    pinned_id   fixed ids for some keys; NULL for keys numbered normally
    start_id    first id for keys that are numbered normally
    """

    name: str
    keys: tuple[str, ...]
    id_col: str
    columns: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    attributes: Callable[[], Mapping[str, Column]] | None = None
    pinned_id: Callable[[], Column] | None = None
    start_id: int = 0

    @property
    def table_keys(self) -> tuple[str, ...]:
        """Key columns as named in the dimension table."""
        return tuple(self.renames.get(k, k) for k in self.keys)

    def input_name(self, column: str) -> str:
        """Input-side name of a dimension column (undoes ``renames``)."""
        back = {v: k for k, v in self.renames.items()}
        return back.get(column, column)


@dataclass(frozen=True)
class StarModel:
    """Dimensions, fact columns and master-table columns of one star schema."""

    dimensions: tuple[Dimension, ...]
    fact_name: str
    fact_columns: tuple[str, ...]
    master_columns: tuple[str, ...]

    def only(self, names: Sequence[str]) -> StarModel:
        """The model with the dimensions ``names`` alone; their ids and columns are all that the fact keeps of keys."""
        chosen = tuple(self.dimension(n) for n in names)
        others = [d for d in self.dimensions if d not in chosen]
        ids = {d.id_col for d in others}
        gone = {d.input_name(c) for d in others for c in d.columns} - {d.input_name(c) for d in chosen for c in d.columns}
        return replace(
            self,
            dimensions=chosen,
            fact_columns=tuple(c for c in self.fact_columns if c not in ids),
            master_columns=tuple(c for c in self.master_columns if c not in gone),
        )

    def dimension(self, name: str) -> Dimension:
        for dim in self.dimensions:
            if dim.name == name:
                return dim
        raise KeyError(name)

    @property
    def table_names(self) -> tuple[str, ...]:
        return tuple(d.name for d in self.dimensions) + (self.fact_name,)
