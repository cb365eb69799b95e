"""Pack many short string columns into one to reduce shuffle size.

Every column of a shuffled row has its own length field and padding. This overhead is larger than a
short string and compresses poorly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.functions.text import exact_column, pack, unpack_first

PACKED_COLUMN = "_packed"
_VERBATIM_COLUMN = "_verbatim"


def pack_rows(
    rows: DataFrame, columns: Sequence[str], packed_override: Column | None = None
) -> DataFrame:
    """Replace the string columns among ``columns`` with a single :data:`PACKED_COLUMN`.

    If given, ``packed_override`` is used as the packed value; it packs the same columns in another
    representation. Rows whose strings would not round-trip byte for byte also keep the originals
    in a fallback column.
    """
    string_cols = [
        exact_column(name) for name in _get_string_columns(rows.schema, columns)
    ]
    exact_packed = pack(*(exact_column(name).cast("string") for name in columns))
    packed_df = rows.withColumn(
        PACKED_COLUMN, exact_packed if packed_override is None else packed_override
    )
    is_lossless = F.is_valid_utf8(F.concat_ws("", *string_cols))
    if packed_override is not None:
        is_lossless &= F.col(PACKED_COLUMN) == exact_packed
    verbatim = F.when(~is_lossless, F.array(*string_cols))
    return packed_df.withColumn(_VERBATIM_COLUMN, verbatim).drop(
        *_get_string_columns(rows.schema, columns)
    )


def unpack_rows(
    packed_df: DataFrame, columns: Sequence[str], schema: StructType
) -> DataFrame:
    """Reverse :func:`pack_rows`, restoring ``schema``. Columns added after packing come last."""
    extra_cols = [
        name
        for name in packed_df.columns
        if name not in (*schema.names, PACKED_COLUMN, _VERBATIM_COLUMN)
    ]
    part_cols = [f"_part_{index}" for index in range(len(columns))]
    head, tail = unpack_first(F.col(PACKED_COLUMN))
    for part_col in part_cols:
        packed_df = packed_df.withColumns({part_col: head, PACKED_COLUMN: tail})
    verbatim = F.col(_VERBATIM_COLUMN)
    string_cols = {
        name: F.nvl2(verbatim, verbatim[position], part_cols[columns.index(name)])
        for position, name in enumerate(_get_string_columns(schema, columns))
    }
    unpacked_df = prevent_recomputation(packed_df, *part_cols).withColumns(string_cols)
    return unpacked_df.select(*map(exact_column, [*schema.names, *extra_cols]))


def _get_string_columns(schema: StructType, columns: Sequence[str]) -> list[str]:
    return [
        field.name
        for field in schema
        if field.name in columns and field.dataType == StringType()
    ]
