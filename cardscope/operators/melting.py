"""Unpivoting of mixed-type columns into rows, so that a single aggregation can process them all."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscope.functions.text import quoted

ITEM_COLUMN = "_item"


def _slot_type_and_expr(column: str, data_type: str) -> tuple[str, str]:
    """Return a column's slot type and the SQL expression for its value. Integers and dates share a bigint slot."""
    if data_type == "date":
        return "bigint", f"bigint(unix_date({quoted(column)}))"
    if data_type in ("tinyint", "smallint", "int"):
        return "bigint", f"bigint({quoted(column)})"
    return data_type, quoted(column)


def melt_tuples(
    df: DataFrame, id_cols: Sequence[str], column_tuples: Sequence[Sequence[str]]
) -> tuple[DataFrame, list[list[str]]]:
    """Unpivot to one row per input row and column tuple, with the tuple's index in ``ITEM_COLUMN``.

    ``DataFrame.unpivot`` would cast all values to a common type. To keep them exact, each tuple position gets
    one slot column per type, of which each tuple populates one. Also returns the slot names for each position.
    """
    column_types = dict(df.dtypes)
    struct_fields = [
        [f"{index} AS {ITEM_COLUMN}"] for index in range(len(column_tuples))
    ]
    slots = []
    for position, columns in enumerate(zip(*column_tuples)):
        typed_exprs = [
            _slot_type_and_expr(column, column_types[column]) for column in columns
        ]
        slot_types = dict.fromkeys(expr_type for expr_type, _ in typed_exprs)
        slots.append(
            [f"_slot_{position}_{type_index}" for type_index in range(len(slot_types))]
        )
        for fields, (expr_type, expr) in zip(struct_fields, typed_exprs):
            for slot, slot_type in zip(slots[position], slot_types):
                fields.append(
                    f"CAST({expr if slot_type == expr_type else 'NULL'} AS {slot_type}) AS {slot}"
                )
    structs_sql = ", ".join(f"struct({', '.join(fields)})" for fields in struct_fields)
    return df.selectExpr(*map(quoted, id_cols), f"inline(array({structs_sql}))"), slots


def melt(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Unpivot individual columns. See ``melt_tuples``."""
    melted_df, (slots,) = melt_tuples(df, id_cols, [(column,) for column in value_cols])
    return melted_df, slots


def has_value(slots: Sequence[str]) -> Column:
    """Return a predicate that is true when the melted value in ``slots`` is non-null."""
    return F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots))
