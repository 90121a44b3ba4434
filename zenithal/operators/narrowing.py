"""32-bit copies of 64-bit keys, for tools that only support 32-bit integers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zenithal.functions.formulas import derive_columns


def with_short_keys(
    df: DataFrame, keys: Sequence[str], strict: bool = True
) -> DataFrame:
    """Add a 32-bit `short_<key>` per key, and an `overflows` flag set if any key is out of range.

    If `strict`, an out-of-range key fails the job. Otherwise its 32-bit copy is null, and the
    original key remains available as a fallback.
    """
    cast_exprs = {}
    for key in keys:
        error_expr = f"raise_error(concat('{key} ', {key}, ' does not fit in 32 bits'))"
        out_of_range = f"{key} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
        cast_exprs[f"short_{key}"] = (
            f"IF({out_of_range}, {error_expr if strict else 'NULL'}, int({key}))"
        )
    overflows = " OR ".join(f"NOT short_{key} <=> {key}" for key in keys)
    return derive_columns(df, **cast_exprs, overflows=overflows)
