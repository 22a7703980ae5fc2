"""Generic DataFrame operators: signals, reshaping, linear algebra, flags, records, ordering.

Every operator takes DataFrames and column names and returns a DataFrame,
so it fits ``df.transform(...)`` and composes with the rest of a plan.
"""

from ketframe.operators.flags import (distribution_report, marginalize, missing_members, pack_flags,
                                      remap_flags, transform_flags, unpack_flags)
from ketframe.operators.linalg import matmul, matvec, propagate
from ketframe.operators.ordering import first_n, stack_tables, top_k_per_group
from ketframe.operators.records import (extract_records, final_rows, ordered_concat, resolve_codes,
                                        split_records)
from ketframe.operators.reshape import (cells_to_matrix, densify, drop_zeros, matrix_lookup, matrix_to_cells,
                                        one_hot, rows_to_vector, vector_to_rows)
from ketframe.operators.signals import (calibrate, combine_signals, complex_sum, cross_correlate, harmonics,
                                        signal_power, to_signal)

__all__ = [
    "calibrate", "cells_to_matrix", "combine_signals", "complex_sum", "cross_correlate", "densify",
    "distribution_report", "drop_zeros", "extract_records", "final_rows", "first_n", "harmonics",
    "marginalize", "matmul", "matrix_lookup", "matrix_to_cells", "matvec", "missing_members", "one_hot",
    "ordered_concat", "pack_flags", "propagate", "remap_flags", "resolve_codes", "rows_to_vector",
    "signal_power", "split_records", "stack_tables", "to_signal", "top_k_per_group", "transform_flags",
    "unpack_flags", "vector_to_rows",
]
