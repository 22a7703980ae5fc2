"""Sparse operators: validation, sparsity, application, composition, order, gates on states.

Operators are cell tables ``(op_id, row, col, re, im)``.  Applying one to
many states is :func:`~ketframe.operators.linalg.matvec`; composing two is
:func:`~ketframe.operators.linalg.matmul`.  Iterative jobs (schedules,
powers) loop on the driver over a short list of operator ids while the
vectors and matrices stay distributed, cutting the plan every few steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.functions import bits as B
from ketframe.functions.text import norm_code
from ketframe.operators.flags import transform_flags
from ketframe.operators.linalg import cut_lineage, matmul, matvec, propagate
from ketframe.operators.reshape import drop_zeros
from ketframe.plans import reference_views as V
from ketframe.plans.gates import gram_check, matrix_cells_ok, validate_library
from ketframe.plans.runs import run_catalog_of
from ketframe.plans.states import finals
from ketframe.sources.amplitudes import AMP_COLUMNS, clean_amplitudes
from ketframe.sources.tables import read_table

TOL = 1e-9
MAX_POWER = 64


def _dims(cells: DataFrame) -> DataFrame:
    return cells.groupBy("op_id").agg(F.max("qubits").alias("qubits")).withColumn("n", B.one(F.col("qubits")))


def validate_operators(cells: DataFrame, tol: float = TOL) -> DataFrame:
    dims = _dims(cells)
    j = cells.join(dims.select("op_id", "n"), "op_id")
    oor = (F.col("row") < 0) | (F.col("row") >= F.col("n")) | (F.col("col") < 0) | (F.col("col") >= F.col("n"))
    s = j.groupBy("op_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when((F.col("re") != 0) | (F.col("im") != 0), 1)).alias("nonzero"),
        F.count(F.when(oor, 1)).alias("out_of_range"),
        (F.count(F.lit(1)) - F.count_distinct("row", "col")).alias("repeated"))
    g = gram_check(cells.select("op_id", "row", "col", "re", "im"), ["op_id"], dims.select("op_id", "n"), tol)
    out = dims.join(s, "op_id").join(g, "op_id")
    ok = (F.col("out_of_range") == 0) & (F.col("repeated") == 0) & F.col("unitary")
    return out.select("op_id", F.col("qubits").cast("int"), "cells", "nonzero", "out_of_range", "repeated",
                      ok.alias("unitary"))


def sparsify(cells: DataFrame, tol: float = 0.0) -> DataFrame:
    return drop_zeros(cells, ["re", "im"], tol).select("op_id", "row", "col", "re", "im")


def apply_to_finals(final: DataFrame, catalog: DataFrame, cells: DataFrame, op_id: int) -> DataFrame:
    """``op_id`` applied to the final state of every run whose program has the operator's width."""
    op = cells.filter(F.col("op_id") == op_id).select("row", "col", "re", "im", "qubits")
    width = op.agg(F.max("qubits").alias("_q"))
    runs = catalog.select("run_id", "qubits").join(width, F.col("qubits") == F.col("_q")).select("run_id")
    v = final.join(runs, "run_id").select("run_id", F.col("basis").alias("idx"), "re", "im")
    out = matvec(op, v, keys=["run_id"])
    return out.select("run_id", F.col("idx").alias("basis"), "re", "im")


def schedule_width(cells: DataFrame, schedule: Sequence[int]) -> int | None:
    """The common width of the scheduled operators; unknown ids or mixed widths raise."""
    if not schedule:
        return None
    ids = sorted(set(int(s) for s in schedule))
    rows = cells.filter(F.col("op_id").isin(ids)).groupBy("op_id").agg(F.max("qubits").alias("q")).collect()
    found = {r["op_id"]: r["q"] for r in rows}
    missing = [i for i in ids if i not in found]
    if missing:
        raise ValueError(f"unknown operator ids in schedule: {missing}")
    widths = set(found.values())
    if len(widths) != 1:
        raise ValueError(f"schedule mixes widths {sorted(widths)}")
    return widths.pop()


def propagate_states(start: DataFrame, catalog: DataFrame, cells: DataFrame, schedule: Sequence[int]) -> DataFrame:
    """Step-0 states pushed through the schedule; an empty schedule returns them unchanged."""
    s0 = start.filter(F.col("step") == 0).select("run_id", "basis", "re", "im")
    n = schedule_width(cells, schedule)
    if n is None:
        return s0
    runs = catalog.filter(F.col("qubits") == n).select("run_id")
    v = s0.join(runs, "run_id").select("run_id", F.col("basis").alias("idx"), "re", "im")
    m = cells.select(F.col("op_id").alias("name"), "row", "col", "re", "im")
    out = propagate(v, m, list(schedule), name="name", keys=["run_id"])
    return out.select("run_id", F.col("idx").alias("basis"), "re", "im")


def compose(cells: DataFrame, a: int, b: int) -> DataFrame:
    """``A B`` for two operators of equal width."""
    ws = schedule_width(cells, [a, b])
    if ws is None:
        raise ValueError("need two operators")
    ma = cells.filter(F.col("op_id") == a)
    mb = cells.filter(F.col("op_id") == b)
    return matmul(ma, mb).select("row", "col", "re", "im")


def orders(cells: DataFrame, max_power: int = MAX_POWER, tol: float = TOL) -> DataFrame:
    """Smallest k <= max_power with M^k within ``tol`` of the identity, else NULL.

    All operators advance together: P_k = P_(k-1) M joined on the inner index
    and keyed by op_id.  After each power a per-operator check (one row per
    operator) marks which are done; those leave the powers by an anti-join and
    their order is kept as a small table, so only one number per step, the
    count of operators still iterating, reaches the driver.
    """
    m = cells.select("op_id", "row", "col", "re", "im")
    dims = _dims(cells).select("op_id", "n")
    diag = F.col("row") == F.col("col")
    close = (F.abs(F.col("re") - F.when(diag, 1.0).otherwise(0.0)) <= tol) & (F.abs(F.col("im")) <= tol)
    found = []
    p, m_active = m, m
    for k in range(1, max_power + 1):
        if k > 1:
            p = matmul(p, m_active, keys=["op_id"])
        # the power is read by the check and by the next product; materialize it once
        p = cut_lineage(p)
        chk = p.join(dims, "op_id").groupBy("op_id", "n").agg(
            F.count(F.when(~close, 1)).alias("_bad"), F.count(F.when(diag & close, 1)).alias("_d"))
        st = cut_lineage(chk.select("op_id", ((F.col("_bad") == 0) & (F.col("_d") == F.col("n"))).alias("_done")))
        done = st.filter(F.col("_done")).select("op_id")
        found.append(done.withColumn("order", F.lit(k)))
        if st.filter(~F.col("_done")).count() == 0:
            break
        # an operator whose power has no cells left can never return to the identity and drops out here
        p = p.join(done, "op_id", "left_anti")
        m_active = m.join(st.filter(~F.col("_done")).select("op_id"), "op_id", "left_semi")
    hits = found[0]
    for f in found[1:]:
        hits = hits.unionByName(f)
    return dims.join(hits, "op_id", "left").select(F.col("op_id").cast("long"), F.col("order").cast("int"))


def gate_on_states(final: DataFrame, catalog: DataFrame, library: DataFrame, opcode: str,
                   positions: Sequence[int]) -> DataFrame:
    """Apply a library gate to chosen qubits of every final state."""
    positions = B.check_positions(positions)
    key = opcode.strip().upper()
    status = validate_library(library).filter((norm_code("opcode") == key) & (F.col("status") == "ok"))
    arities = [r["arity"] for r in status.collect()]
    if len(arities) != 1:
        raise ValueError(f"opcode {opcode!r} has no single usable library entry")
    if arities[0] != len(positions):
        raise ValueError(f"{opcode} acts on {arities[0]} qubits, got {len(positions)} positions")
    ok_ops = status.select("opcode")
    cells = matrix_cells_ok(library).join(ok_ops, "opcode", "left_semi").select("row", "col", "re", "im")
    runs = catalog.filter(F.col("qubits") > max(positions)).select("run_id")
    v = final.join(runs, "run_id").select("run_id", "basis", "re", "im")
    return transform_flags(v, ["run_id"], "basis", positions, cells, re="re", im="im").select("run_id", "basis", "re", "im")


# ---------------------------------------------------------------- jobs over the service tables

DEFAULT_OPERATOR = 15
DEFAULT_SCHEDULE = (13, 15, 33)
DEFAULT_PAIR = (15, 13)


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "operator_cells")


def operators_of_one_width(cells: DataFrame, usual: Sequence[int]) -> list[int]:
    """As many operator ids as ``usual`` has, all of one width: ``usual`` itself where its operators share one.

    The first of ``usual`` that exists sets the width; the smallest other ids of that width replace those that don't fit.
    With too few operators of the width, the last one is repeated.
    """
    place = F.array_position(F.array(*map(F.lit, usual)).cast("array<bigint>"), F.col("op_id"))
    order = [F.when(place > 0, place).asc_nulls_last(), F.col("op_id")]
    widths = _dims(cells).select("op_id", "qubits")
    first = widths.orderBy(*order).first()
    if first is None:
        return list(usual)
    ids = [r["op_id"] for r in widths.filter(F.col("qubits") == first["qubits"]).orderBy(*order).limit(len(usual)).collect()]
    return ids + ids[-1:] * (len(usual) - len(ids))


def _distinct_cells(spark: SparkSession, base: str) -> DataFrame:
    """Operator cells with copies of a (op_id, row, col) cell once."""
    return _cells(spark, base).dropDuplicates(["op_id", "row", "col"])


def operator_validation(spark: SparkSession, base: str) -> DataFrame:
    return validate_operators(_cells(spark, base))


def operator_sparsity(spark: SparkSession, base: str, tol: float = 0.0) -> DataFrame:
    return sparsify(_cells(spark, base), tol)


def apply_operator(spark: SparkSession, base: str, op_id: int = DEFAULT_OPERATOR) -> DataFrame:
    amps = read_table(spark, base, "amplitudes").select(*AMP_COLUMNS)
    return apply_to_finals(finals(amps), run_catalog_of(spark, base), _distinct_cells(spark, base), op_id)


def propagate_operators(spark: SparkSession, base: str, schedule: Sequence[int] | None = None) -> DataFrame:
    """Start states pushed through ``schedule``; without one, through three operators of one width."""
    amps = clean_amplitudes(read_table(spark, base, "amplitudes").select(*AMP_COLUMNS))
    if schedule is None:
        schedule = operators_of_one_width(_cells(spark, base), DEFAULT_SCHEDULE)
    return propagate_states(amps, run_catalog_of(spark, base), _distinct_cells(spark, base), schedule)


def compose_operators(spark: SparkSession, base: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """The product of operators ``a`` and ``b``; without them, of two operators of one width."""
    if (a is None) != (b is None):
        raise ValueError("give both operators or neither")
    if a is None:
        a, b = operators_of_one_width(_cells(spark, base), DEFAULT_PAIR)
    return compose(_distinct_cells(spark, base), a, b)


def operator_order(spark: SparkSession, base: str) -> DataFrame:
    return orders(_distinct_cells(spark, base))


def apply_gate_to_states(spark: SparkSession, base: str, opcode: str = "CX", positions: Sequence[int] = (0, 1)) -> DataFrame:
    amps = read_table(spark, base, "amplitudes").select(*AMP_COLUMNS)
    return gate_on_states(finals(amps), run_catalog_of(spark, base), read_table(spark, base, "gate_library"),
                          opcode, positions)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OPS = """
ops AS (SELECT DISTINCT op_id, row, col, re, im, qubits FROM operator_cells)"""


def _one_width(usual: Sequence[int]) -> str:
    """Table ``chosen``: operators of one width in order, as :func:`operators_of_one_width` picks them."""
    order = f"nullif(list_position({list(usual)}, op_id), 0) NULLS LAST, op_id"
    return f"""
widths AS (SELECT op_id, max(qubits) AS q FROM operator_cells GROUP BY op_id),
chosen AS (SELECT op_id, q, row_number() OVER (ORDER BY {order}) AS i FROM widths
           WHERE q = (SELECT q FROM widths ORDER BY {order} LIMIT 1))"""


def _chosen(i: int) -> str:
    return f"(SELECT max_by(op_id, i) FROM chosen WHERE i <= {i + 1})"


def _apply(prev: str, op: int | str, out: str) -> str:
    return (f"{out} AS (SELECT v.run_id, o.row AS basis, sum(o.re * v.re - o.im * v.im) AS re, "
            f"sum(o.re * v.im + o.im * v.re) AS im FROM {prev} v JOIN ops o ON o.op_id = {op} AND o.col = v.basis "
            f"GROUP BY v.run_id, o.row)")


OPERATOR_VALIDATION_SQL = """
WITH dims AS (SELECT op_id, max(qubits) AS q, CAST(1 AS BIGINT) << max(qubits) AS n FROM operator_cells GROUP BY op_id),
stats AS (SELECT o.op_id, count(*) AS cells, count(*) FILTER (WHERE re <> 0 OR im <> 0) AS nonzero,
                 count(*) FILTER (WHERE row < 0 OR row >= n OR col < 0 OR col >= n) AS oor,
                 count(*) - count(DISTINCT (row, col)) AS repeated
          FROM operator_cells o JOIN dims USING (op_id) GROUP BY o.op_id),
gram AS (SELECT a.op_id, a.col AS i, b.col AS j, sum(a.re * b.re + a.im * b.im) AS gr, sum(a.re * b.im - a.im * b.re) AS gi
         FROM operator_cells a JOIN operator_cells b ON a.op_id = b.op_id AND a.row = b.row GROUP BY ALL),
chk AS (SELECT op_id, count(*) FILTER (WHERE i = j AND abs(gr - 1) <= 1e-9 AND abs(gi) <= 1e-9) AS d,
               count(*) FILTER (WHERE NOT (abs(gr - CASE WHEN i = j THEN 1 ELSE 0 END) <= 1e-9 AND abs(gi) <= 1e-9)) AS bad
        FROM gram GROUP BY op_id)
SELECT op_id, CAST(q AS INTEGER) AS qubits, cells, nonzero, oor AS out_of_range, repeated,
       oor = 0 AND repeated = 0 AND coalesce(bad, 0) = 0 AND coalesce(d, 0) = n AS unitary
FROM dims JOIN stats USING (op_id) LEFT JOIN chk USING (op_id)"""

OPERATOR_SPARSITY_SQL = "SELECT op_id, row, col, re, im FROM operator_cells WHERE abs(re) > 0 OR abs(im) > 0"

APPLY_OPERATOR_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.AMPLITUDES, _OPS, f"""
v0 AS (SELECT f.run_id, f.basis, f.re, f.im FROM finals f JOIN catalog c USING (run_id)
       WHERE c.qubits = (SELECT max(qubits) FROM ops WHERE op_id = {DEFAULT_OPERATOR}))""",
                            _apply("v0", DEFAULT_OPERATOR, "v1")], "SELECT run_id, basis, re, im FROM v1")

PROPAGATE_OPERATORS_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.AMPLITUDES, _OPS, _one_width(DEFAULT_SCHEDULE), """
v0 AS (SELECT a.run_id, a.basis, a.re, a.im FROM clean a JOIN catalog c USING (run_id)
       WHERE a.step = 0 AND c.qubits = (SELECT max(q) FROM chosen))"""]
                                + [_apply(f"v{i}", _chosen(i), f"v{i + 1}") for i in range(len(DEFAULT_SCHEDULE))],
                                f"SELECT run_id, basis, re, im FROM v{len(DEFAULT_SCHEDULE)}")

COMPOSE_OPERATORS_SQL = V.sql([_OPS, _one_width(DEFAULT_PAIR)], f"""
SELECT a.row, b.col, sum(a.re * b.re - a.im * b.im) AS re, sum(a.re * b.im + a.im * b.re) AS im
FROM ops a JOIN ops b ON a.op_id = {_chosen(0)} AND b.op_id = {_chosen(1)} AND a.col = b.row
GROUP BY a.row, b.col""")

APPLY_GATE_TO_STATES_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.AMPLITUDES, V.GATE_STATUS, f"""
g AS (SELECT c.i AS r, c.j AS gc, c.re, c.im FROM lib_cells c JOIN lib_status s USING (opcode)
      WHERE s.status = 'ok' AND upper({V.trimmed('c.opcode')}) = 'CX' AND (c.re <> 0 OR c.im <> 0)),
v AS (SELECT f.run_id, f.basis, f.re, f.im FROM finals f JOIN catalog c USING (run_id) WHERE c.qubits > 1)"""], """
SELECT v.run_id, (v.basis & ~CAST(3 AS BIGINT)) | (g.r & 1) | (((g.r >> 1) & 1) << 1) AS basis,
       sum(g.re * v.re - g.im * v.im) AS re, sum(g.re * v.im + g.im * v.re) AS im
FROM v JOIN g ON g.gc = ((v.basis >> 0) & 1) | (((v.basis >> 1) & 1) << 1)
GROUP BY 1, 2""")
