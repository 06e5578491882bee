"""Windows, joins and ordered text per group, for groups of any size.

``WholeGroups`` does these the plain way. ``SplitGroups`` gives the same results for a few huge
groups without ever gathering one: it cuts them into consecutive pieces, treats each piece as a
whole group, and repairs the edges from a summary with one row per piece.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from cardscope.operators.hot_keys import SAMPLES_PER_BUCKET, HotKeys
from cardscope.operators.relational import alias_columns, explode_records

_BUCKET_COLUMN = "_piece"


@dataclass(frozen=True)
class _BaseGroups:
    rows: DataFrame
    keys: Sequence[str]

    def with_rows(self, rows: DataFrame) -> Self:
        """The same groups, with rows that were derived from these."""
        return replace(self, rows=rows)

    def within(self, *columns: str) -> Self:
        """The groups subdivided by further columns, which should have few values."""
        return replace(self, keys=(*self.keys, *columns))


@dataclass(frozen=True)
class RegularGroups(_BaseGroups):
    """Rows grouped by ``keys``, where every group fits in one task. Methods can be chained."""

    fit_in_a_task: ClassVar[bool] = True

    def join(self, dimension: DataFrame, how: str = "inner") -> Self:
        """Join a table with one row per group."""
        return self.with_rows(self.rows.join(dimension, list(self.keys), how))

    def with_aggregates(self, **aggregates: Column) -> Self:
        """Add aggregates over all rows of the group to each of them."""
        return self._over(Window.partitionBy(*self.keys), aggregates)

    def with_previous(self, order: Sequence[str], /, **values: Column) -> Self:
        """Add the latest non-null value among the group's earlier rows."""
        latest = {name: last(value, ignorenulls=True) for name, value in values.items()}
        return self._over(self._from_start(order, until=-1), latest)

    def with_running_totals(self, order: Sequence[str], /, **weights: Column) -> Self:
        """Add sums over the group's rows up to and including each row."""
        totals = {name: F.sum(weight) for name, weight in weights.items()}
        return self._over(self._from_start(order, until=Window.currentRow), totals)

    def concatenate(
        self, order: Sequence[str], texts: Sequence[str], separator: str, total: str
    ) -> DataFrame:
        """One row per group and ``column`` of ``texts``, with its ``text`` joined in order and ``total`` summed."""
        parts = sort_array(collect_list(struct(*order, *texts))).alias("_parts")
        joined = (
            {"column": name, "text": array_join(col("_parts")[name], separator)}
            for name in texts
        )
        gathered = self.rows.groupBy(*self.keys).agg(parts, F.sum(total).alias(total))
        return gathered.select(*self.keys, explode_records(joined), total)

    def _from_start(self, order: Sequence[str], until: int) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, until)
        )

    def _over(self, window: WindowSpec, functions: Mapping[str, Column]) -> Self:
        return self.with_rows(
            self.rows.withColumns(
                {name: value.over(window) for name, value in functions.items()}
            )
        )


@dataclass(frozen=True)
class SkewedGroups(_BaseGroups):
    """The rows of the ``hot`` keys alone, with the methods of ``WholeGroups``.

    The methods that take an order run a small sampling job. That order must tell a group's rows apart.
    """

    fit_in_a_task: ClassVar[bool] = False

    hot: HotKeys
    piece_rows: int

    def join(self, dimension: DataFrame, how: str = "inner") -> Self:
        return self.with_rows(
            self.rows.join(
                broadcast(dimension.where(self.hot.is_hot())), list(self.keys), how
            )
        )

    def with_aggregates(self, **aggregates: Column) -> Self:
        per_group = self.rows.groupBy(*self.keys).agg(*alias_columns(aggregates))
        return self.with_rows(_join_summary(self.rows, per_group, self.keys))

    def with_previous(self, order: Sequence[str], /, **values: Column) -> Self:
        position = struct(*order)
        latest = {
            name: max_by(value, when(value.isNotNull(), position))
            for name, value in values.items()
        }
        return self._piecewise(
            RegularGroups.with_previous, order, values, latest, self._latest_known
        )

    def with_running_totals(self, order: Sequence[str], /, **weights: Column) -> Self:
        totals = {name: F.sum(weight) for name, weight in weights.items()}
        return self._piecewise(
            RegularGroups.with_running_totals,
            order,
            weights,
            totals,
            self._sum_of_known,
        )

    def concatenate(
        self, order: Sequence[str], texts: Sequence[str], separator: str, total: str
    ) -> DataFrame:
        """The pieces are sorted and joined in parallel. A last task only lays the runs of one text end to end."""
        _, pieces = self._cut(order)
        runs = pieces.concatenate(order, texts, separator, total)
        per_text = [*self.keys, "column"]
        text = array_join(
            sort_array(collect_list(struct(_BUCKET_COLUMN, "text")))["text"], separator
        )
        return (
            runs.repartition(*per_text)
            .groupBy(per_text)
            .agg(text.alias("text"), F.sum(total).alias(total))
        )

    @staticmethod
    def _latest_known(in_piece: Column, before_piece: Column) -> Column:
        return coalesce(in_piece, before_piece)

    @staticmethod
    def _sum_of_known(in_piece: Column, before_piece: Column) -> Column:
        return coalesce(in_piece + before_piece, in_piece, before_piece)

    def _piecewise(
        self,
        scan: Callable[..., RegularGroups],
        order: Sequence[str],
        values: Mapping[str, Column],
        of_piece: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Run ``scan`` inside every piece, and ``combine`` it with what the earlier pieces come to.

        The latter is the same scan over two rows per piece: an empty one that opens it, and one
        that closes it with the aggregates ``of_piece``.
        """
        in_place, pieces = self._cut(order)
        before = {name: f"_before_piece_{name}" for name in values}
        edges = in_place.groupBy(*pieces.keys).agg(*alias_columns(of_piece))
        edges = edges.withColumn("_closes", explode(lit([False, True])))
        closing_values = {
            alias: when(col("_closes"), col(name)) for name, alias in before.items()
        }
        scanned = scan(
            RegularGroups(edges, self.keys),
            [_BUCKET_COLUMN, "_closes"],
            **closing_values,
        ).rows
        carried = scanned.where(~col("_closes")).select(*pieces.keys, *before.values())

        rows = _join_summary(scan(pieces, order, **values).rows, carried, pieces.keys)
        repaired = {
            name: combine(col(name), col(alias)) for name, alias in before.items()
        }
        return self.with_rows(
            rows.withColumns(repaired).drop(_BUCKET_COLUMN, *before.values())
        )

    def _cut(self, order: Sequence[str]) -> tuple[DataFrame, RegularGroups]:
        """The rows in consecutive pieces of about ``piece_rows``: where they lie, and shuffled to a task each.

        The cuts become constants of the plan, so a retried task divides its rows exactly as the
        first attempt did, which ``repartitionByRange`` only guarantees after a stored copy.
        """
        position = struct(*self.keys, *order)
        stride = min(SAMPLES_PER_BUCKET, self.piece_rows)
        sample = self.rows.select(position.alias("position")).sample(
            stride / self.piece_rows, seed=0
        )
        chosen = sample.selectExpr(
            f"filter(sort_array(collect_list(position)), (p, i) -> i % {stride} = 0) AS cuts"
        )
        count, text = chosen.select(array_size("cuts"), to_json("cuts")).first()
        cuts = from_json(lit(text), chosen.schema["cuts"].dataType)

        # A row's piece is the index of the last cut at or before it, found by binary search.
        rows = self.rows.withColumn(_BUCKET_COLUMN, lit(0))
        for bit in reversed(range(count.bit_length())):
            further = col(_BUCKET_COLUMN) + (1 << bit)
            rows = rows.withColumn(
                _BUCKET_COLUMN,
                when(get(cuts, further) <= position, further).otherwise(
                    col(_BUCKET_COLUMN)
                ),
            )
        return rows, RegularGroups(
            rows.repartitionById(max(count, 1), _BUCKET_COLUMN),
            (*self.keys, _BUCKET_COLUMN),
        )


Groups = RegularGroups | SkewedGroups


def _join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of a table with one row per hot group or piece; null keys match each other."""
    aliases = {key: f"_summary_{key}" for key in keys}
    same_keys = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(
        broadcast(summary.withColumnsRenamed(aliases)), same_keys, "left"
    ).drop(*aliases.values())
