"""Wide numeric feature tables, represented as one array column plus a list of feature names.

Planning time and generated code grow with the number of columns, so tables with hundreds of
features are assembled, filtered and scored in this packed form and only unpacked for writing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType

from cardscope.functions.arithmetic import constant_array
from cardscope.functions.text import quoted
from cardscope.operators.bounded import collect_pivot_levels, create_local_table
from cardscope.operators.partitioning import repartition_by_keys
from cardscope.operators.relational import union_all
from cardscope.runtime.scratch import materialize

VALUES = "values"
SLOT = "slot"
START = "start"
RUNS = "runs"
# Number of packed slots that use about as much memory as a typical row.
_SLOTS_PER_ROW = 16

# Values within this tolerance of 0 are floating-point error from sums and moments, and are treated as 0.
ZERO_TOLERANCE = 1e-9


def _pack_columns(columns: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'double({quoted(column)})' for column in columns)})"
    ).alias(VALUES)


def _densify_runs(width: int, fill: float | None) -> Column:
    """Expand a key's sorted runs into a dense array of ``width`` slots, padding gaps with ``fill``."""
    fill_sql = f"CAST({'NULL' if fill is None else fill} AS double)"

    def build_padding_sql(run_index: str, end: str | int) -> str:
        """Build SQL that pads up to ``end`` from the end of a run, or from slot 0 if the run does not exist."""
        run_sql = f"get({RUNS}, {run_index})"
        return f"array_repeat({fill_sql}, {end} - coalesce({run_sql}.{START} + array_size({run_sql}.{VALUES}), 0))"

    padded_sql = f"transform({RUNS}, (run, i) -> concat({build_padding_sql('i - 1', f'run.{START}')}, run.{VALUES}))"
    return expr(
        f"concat(coalesce(flatten({padded_sql}), array()), {build_padding_sql(f'array_size({RUNS}) - 1', width)})"
    )


@dataclass(frozen=True)
class FeatureBlock:
    """Sparse features stored as ``runs``: ``(key, start, values)`` rows that fill consecutive slots from ``start``."""

    runs: DataFrame
    key: str
    names: tuple[str, ...]

    @classmethod
    def from_table(cls, df: DataFrame, key: str, name_pattern: str = "{}") -> Self:
        """Pack the non-key columns of a DataFrame with one row per key, naming the features with ``name_pattern``."""
        columns = [column for column in df.columns if column != key]
        runs_df = df.select(key, lit(0).alias(START), _pack_columns(columns))
        return cls(runs_df, key, tuple(map(name_pattern.format, columns)))

    @classmethod
    def from_subsets(
        cls, df: DataFrame, key: str, label_col: str, name_patterns: Mapping[str, str]
    ) -> Self:
        """Pivot a DataFrame with one row per key and label into one set of features per label in ``name_patterns``."""
        columns = [column for column in df.columns if column not in (key, label_col)]
        label_index = (
            array_position(
                constant_array(list(name_patterns), "string"), col(label_col)
            ).cast("int")
            - 1
        )
        filtered_df = df.where(col(label_col).isin(*name_patterns))
        runs_df = filtered_df.select(
            key, (label_index * len(columns)).alias(START), _pack_columns(columns)
        )
        return cls(
            runs_df,
            key,
            tuple(
                pattern.format(name)
                for pattern in name_patterns.values()
                for name in columns
            ),
        )

    @classmethod
    def from_levels(
        cls, df: DataFrame, key: str, pivot_cols: Sequence[str], measures: Sequence[str]
    ) -> Self:
        """Pivot a materialized DataFrame with one row per key and level of ``pivot_cols``. Intended for sparse levels.

        Each feature is named by joining its level's values and its measure with ``&``.
        """
        levels_df = df.select(*pivot_cols)
        levels = collect_pivot_levels(levels_df, f"a pivot by {', '.join(pivot_cols)}")
        offsets = [
            (*values, index * len(measures)) for index, values in enumerate(levels)
        ]
        offsets_df = create_local_table(
            df.sparkSession, offsets, f"{levels_df.schema.toDDL()}, {START} int"
        )
        runs_df = df.join(broadcast(offsets_df), list(pivot_cols)).select(
            key, START, _pack_columns(measures)
        )
        return cls(
            runs_df,
            key,
            tuple(
                "&".join([*map(str, values), name])
                for values in levels
                for name in measures
            ),
        )

    @classmethod
    def side_by_side(cls, blocks: Sequence["FeatureBlock"]) -> Self:
        """Concatenate the features of ``blocks``, in order, into a single block."""
        names: list[str] = []
        shifted_runs = []
        for block in blocks:
            shifted_runs.append(block.runs.withColumn(START, col(START) + len(names)))
            names += block.names
        if len(set(names)) < len(names):
            raise ValueError(
                "feature blocks share names; give them distinct name patterns"
            )
        return cls(union_all(shifted_runs), blocks[0].key, tuple(names))

    def rows_for(self, entities_df: DataFrame) -> int:
        """Estimate the size of the runs for ``entities_df`` as an equivalent number of typical rows."""
        return entities_df.count() * (1 + len(self.names) // _SLOTS_PER_ROW)

    def gathered(self, entities_df: DataFrame) -> DataFrame:
        """Join each row of ``entities_df`` to its runs, giving a sparse storage format in which gaps take no space.

        This is equivalent to one left join per original block, but needs a single shuffle. Runs never
        overlap, so the number of runs per key is bounded by the number of features.
        """
        sorted_runs = sort_array(collect_list(struct(START, VALUES))).alias(RUNS)
        runs_df = (
            repartition_by_keys(self.runs, [self.key], self.rows_for(entities_df))
            .groupBy(self.key)
            .agg(sorted_runs)
        )
        return entities_df.join(runs_df.hint("merge"), self.key, "left")


@dataclass(frozen=True)
class FeatureMatrix:
    """One row per entity, with its ID columns and a ``values`` array holding one slot per feature name.

    A zero-filled matrix may also keep a sparse copy of its rows in ``compact``, with ``runs`` instead of ``values``.
    """

    rows: DataFrame
    names: tuple[str, ...]
    compact: DataFrame | None = None

    @classmethod
    def from_table(
        cls, df: DataFrame, id_cols: Sequence[str], names: Sequence[str] | None = None
    ) -> Self:
        """Pack the ``names`` columns of a wide table, retaining ``id_cols``. Defaults to all other numeric columns."""
        if names is None:
            numeric_cols = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, NumericType)
            ]
            names = [name for name in numeric_cols if name not in id_cols]
        return cls(df.select(*id_cols, _pack_columns(names)), tuple(names))

    @classmethod
    def from_gathered(
        cls, sparse_df: DataFrame, names: Sequence[str], fill: float | None = None
    ) -> Self:
        """Build a dense matrix from the output of ``FeatureBlock.gathered``, padding gaps with ``fill``."""
        dense_df = sparse_df.withColumn(VALUES, _densify_runs(len(names), fill)).drop(
            RUNS
        )
        return cls(dense_df, tuple(names), sparse_df if fill == 0 else None)

    @classmethod
    def assemble(cls, entities_df: DataFrame, blocks: Sequence[FeatureBlock]) -> Self:
        """Concatenate and materialize ``blocks`` for every row of ``entities_df``. Missing features are null."""
        combined_block = FeatureBlock.side_by_side(blocks)
        return cls.from_gathered(
            materialize(combined_block.gathered(entities_df)), combined_block.names
        )

    @property
    def id_columns(self) -> list[str]:
        return [column for column in self.rows.columns if column != VALUES]

    def where(self, condition: Column) -> Self:
        """Filter entities by a condition on their ID columns."""
        sparse_df = None if self.compact is None else self.compact.where(condition)
        return FeatureMatrix(self.rows.where(condition), self.names, sparse_df)

    def including(self, columns: Sequence[str]) -> Self:
        """Return a matrix with the given non-feature ``columns`` appended as features."""
        df = self.rows.withColumn(VALUES, concat(VALUES, _pack_columns(columns)))
        return FeatureMatrix(df, (*self.names, *columns))

    def wide(self) -> DataFrame:
        """Unpack to wide format, with one column per feature."""
        feature_exprs = [
            f"{VALUES}[{slot}] AS {quoted(name)}"
            for slot, name in enumerate(self.names)
        ]
        return self.rows.selectExpr(*map(quoted, self.id_columns), *feature_exprs)

    def cells(self) -> DataFrame:
        """Explode to long format: one row per entity and feature, with ``slot``, ``feature`` and ``value``."""
        exploded_df = self.rows.select(
            *self.id_columns, posexplode_outer(VALUES).alias(SLOT, "value")
        )
        return exploded_df.withColumn(
            "feature", constant_array(self.names, "string")[col(SLOT)]
        )
