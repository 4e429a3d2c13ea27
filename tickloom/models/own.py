"""One symbol's own models inside a task, and their form as rows of a table.

A model is a group of rows, numbered by `part`: one for each tree of a forest, and a single one for the other kinds.
So rows stay small however large a forest is, and any reader of Parquet can inspect them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa

from tickloom.models.kernels.layers import NetworkArchitecture
from tickloom.models.kernels.newton import sigmoid
from tickloom.models.kernels.trees import TreeEnsemble

_DOUBLES = pa.list_(pa.float64())
_INTS = pa.list_(pa.int32())


@dataclass(frozen=True)
class LocalLogisticModel:
    """One weight for each unscaled feature."""

    COLUMN: ClassVar = pa.field(
        "logistic", pa.struct({"weights": _DOUBLES, "intercept": pa.float64()})
    )

    weights: list[float]
    intercept: float

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row."""
        return sigmoid(inputs @ self.weights + self.intercept)

    def to_parts(self) -> pa.StructArray:
        """The values of `COLUMN`."""
        return pa.array([asdict(self)], self.COLUMN.type)

    @classmethod
    def from_parts(cls, parts: pa.StructArray) -> LocalLogisticModel:
        """The inverse of `to_parts`."""
        return cls(**parts[0].as_py())


@dataclass(frozen=True)
class LocalForestModel:
    """The trees of a random forest."""

    COLUMN: ClassVar = pa.field(
        "tree",
        pa.struct(
            {
                "feature": _INTS,
                "threshold": _DOUBLES,
                "to_child": _INTS,
                "n_rows": _INTS,
                "up_share": _DOUBLES,
            }
        ),
    )

    trees: TreeEnsemble

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row."""
        return self.trees.probability(inputs)

    def to_parts(self) -> pa.StructArray:
        """The values of `COLUMN`."""
        bounds, *of_nodes = self.trees
        lists = [pa.ListArray.from_arrays(bounds, values) for values in of_nodes]
        return pa.StructArray.from_arrays(lists, self.COLUMN.type.names).cast(
            self.COLUMN.type
        )

    @classmethod
    def from_parts(cls, parts: pa.StructArray) -> LocalForestModel:
        """The inverse of `to_parts`."""
        bounds = np.append(0, np.cumsum(parts.field("feature").value_lengths()))
        return cls(
            TreeEnsemble(
                bounds, *(lists.flatten().to_numpy() for lists in parts.flatten())
            )
        )


@dataclass(frozen=True)
class LocalNetworkModel:
    """The shape, input scale and weights of a network."""

    COLUMN: ClassVar = pa.field(
        "network",
        pa.struct(
            {
                "hidden": _INTS,
                "activation": pa.string(),
                "means": _DOUBLES,
                "deviations": _DOUBLES,
                "weights": _DOUBLES,
            }
        ),
    )

    layers: NetworkArchitecture
    weights: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row."""
        return self.layers.probability(self.weights, inputs)

    def to_parts(self) -> pa.StructArray:
        """The values of `COLUMN`."""
        return pa.array(
            [{**asdict(self.layers), "weights": self.weights}], self.COLUMN.type
        )

    @classmethod
    def from_parts(cls, parts: pa.StructArray) -> LocalNetworkModel:
        """The inverse of `to_parts`."""
        fields = parts[0].as_py()
        return cls(
            weights=np.array(fields.pop("weights")),
            layers=NetworkArchitecture(**fields),
        )


LocalModel = LocalLogisticModel | LocalForestModel | LocalNetworkModel

_MODEL_TYPES = (LocalLogisticModel, LocalForestModel, LocalNetworkModel)
MODEL_PARTS_SCHEMA = pa.schema(
    [("part", pa.int32()), *(kind.COLUMN for kind in _MODEL_TYPES)]
)


def model_to_table(model: LocalModel) -> pa.Table:
    """A model as rows of `PARTS`, with nulls in the columns of the other kinds."""
    parts = model.to_parts()
    columns = (
        (
            parts
            if parts.type == kind.COLUMN.type
            else pa.nulls(len(parts), kind.COLUMN.type)
        )
        for kind in _MODEL_TYPES
    )
    return pa.table(
        [np.arange(len(parts), dtype=np.int32), *columns], schema=MODEL_PARTS_SCHEMA
    )


def model_from_table(rows: pa.Table) -> LocalModel:
    """The inverse of `to_rows`, for rows in any order."""
    (kind,) = (kind for kind in _MODEL_TYPES if not rows[kind.COLUMN.name].null_count)
    return kind.from_parts(rows.sort_by("part")[kind.COLUMN.name].combine_chunks())


def serialize_model_table(rows: pa.Table) -> bytes:
    """Rows of one model as a single compressed value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def deserialize_model_table(packed: Iterable[pa.BinaryScalar]) -> pa.Table:
    """The rows inside one or more results of `pack_rows`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(one.as_py(), options=options).read_all() for one in packed
    )


def strip_for_scoring(rows: pa.Table) -> pa.Table:
    """Rows of one model with zeros for all that no score depends on, so that they compress further."""
    name = LocalForestModel.COLUMN.name
    if rows[name].null_count:
        return rows
    trees = LocalForestModel.from_parts(rows[name].combine_chunks()).trees
    is_leaf = trees.to_child == 0
    lean = trees._replace(
        feature=trees.feature * ~is_leaf,
        n_rows=trees.n_rows * 0,
        up_share=trees.up_share * is_leaf,
    )
    return rows.set_column(
        rows.column_names.index(name), name, LocalForestModel(lean).to_parts()
    )
