"""What final simulator states say: operator expectation values, single-qubit states, and differences between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.functions import bits as B
from ketframe.functions import complex as cx
from ketframe.operators.linalg import cut_lineage
from ketframe.operators.signals import combine_signals
from ketframe.plans import reference_views as V
from ketframe.plans.runs import run_catalog_of
from ketframe.plans.states import finals
from ketframe.sources.tables import read_table


def expectations(final: DataFrame, catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """``v* M v`` for every final state v and every operator M of the state's width; 0 where nothing contributes."""
    widths = cells.groupBy("op_id").agg(F.max("qubits").alias("qubits"))
    sized = final.join(catalog.select("run_id", "qubits"), "run_id").select("run_id", "qubits", "basis", "re", "im")
    pairs = sized.select("run_id", "qubits").distinct().join(widths, "qubits").select("run_id", "op_id")
    m = cells.select("op_id", "row", F.col("col").alias("basis"), F.col("re").alias("_wr"), F.col("im").alias("_wi")).join(widths, "op_id")
    p = cx.mul((F.col("_wr"), F.col("_wi")), (F.col("re"), F.col("im")))
    mv = sized.join(m, ["qubits", "basis"]).groupBy("run_id", "op_id", F.col("row").alias("basis")).agg(
        F.sum(p[0]).alias("_mr"), F.sum(p[1]).alias("_mi"))
    e = cx.mul(cx.conj((F.col("re"), F.col("im"))), (F.col("_mr"), F.col("_mi")))
    sums = mv.join(sized, ["run_id", "basis"]).groupBy("run_id", "op_id").agg(F.sum(e[0]).alias("re"), F.sum(e[1]).alias("im"))
    return pairs.join(sums, ["run_id", "op_id"], "left").na.fill(0.0, ["re", "im"])


def reduced_states(final: DataFrame, catalog: DataFrame) -> DataFrame:
    """The 2 by 2 density matrix of every single qubit of every final state, and its purity."""
    q, one = F.col("qubit"), B.bit_of(F.col("basis"), F.col("qubit")) == 1
    cells = final.join(catalog.select("run_id", "qubits"), "run_id").select(
        "run_id", "basis", "re", "im", F.explode(F.sequence(F.lit(0), F.col("qubits") - 1)).alias("qubit"))
    part = lambda c, bit: F.coalesce(F.sum(F.when(one == bit, F.col(c))), F.lit(0.0))
    pairs = cells.groupBy("run_id", "qubit", F.col("basis").bitwiseAND(F.bitwise_not(B.one(q))).alias("_rest")).agg(
        part("re", False).alias("ar"), part("im", False).alias("ai"), part("re", True).alias("br"), part("im", True).alias("bi"))
    a, b = (F.col("ar"), F.col("ai")), (F.col("br"), F.col("bi"))
    ab = cx.mul(a, cx.conj(b))
    r = pairs.groupBy("run_id", "qubit").agg(F.sum(cx.norm(a)).alias("p0"), F.sum(cx.norm(b)).alias("p1"),
                                             F.sum(ab[0]).alias("re"), F.sum(ab[1]).alias("im"))
    cell = lambda re, im: F.struct(re.alias("re"), im.alias("im"))
    zero, re, im = F.lit(0.0), F.col("re"), F.col("im")
    rho = F.array(F.array(cell(F.col("p0"), zero), cell(re, im)), F.array(cell(re, zero - im), cell(F.col("p1"), zero)))
    purity = F.col("p0") * F.col("p0") + F.col("p1") * F.col("p1") + 2 * (re * re + im * im)
    return r.select("run_id", "qubit", rho.alias("rho"), purity.alias("purity"))


def differences(final: DataFrame, runs: DataFrame, tol: float = 1e-9, least_overlap: float = 1e-12) -> DataFrame:
    """Where a run's final state differs from that of its program's first run, global phase aside.

    ``final`` is read several times, so pass a materialized table.
    """
    f = final.join(runs.select("run_id", "program_id"), "run_id").select("program_id", "run_id", "basis", "re", "im")
    members = f.select("program_id", "run_id").distinct()
    first = members.groupBy("program_id").agg(F.min("run_id").alias("reference_run"))
    compared = members.join(first, "program_id").filter(F.col("run_id") != F.col("reference_run")).select("run_id", "reference_run")
    amps = f.select("run_id", "basis", "re", "im").join(compared, "run_id")
    refs = f.select(F.col("run_id").alias("reference_run"), "basis", F.col("re").alias("_rr"), F.col("im").alias("_ri"))
    a, r = (F.col("re"), F.col("im")), (F.col("_rr"), F.col("_ri"))
    s = cx.mul(cx.conj(r), a)
    overlap = amps.join(refs, ["reference_run", "basis"]).groupBy("run_id").agg(F.sum(s[0]).alias("_sr"), F.sum(s[1]).alias("_si"))
    size = cx.magnitude((F.col("_sr"), F.col("_si")))
    phase = compared.join(overlap, "run_id", "left").select(
        "run_id", "reference_run", F.when(size > least_overlap, F.col("_sr") / size).otherwise(1.0).alias("_ur"),
        F.when(size > least_overlap, F.col("_si") / size).otherwise(0.0).alias("_ui"))
    turned = cx.mul(a, cx.conj((F.col("_ur"), F.col("_ui"))))
    keys = ["run_id", "reference_run", "basis"]
    states = amps.join(phase, ["run_id", "reference_run"]).select(*keys, turned[0].alias("re"), turned[1].alias("im"))
    expected = compared.join(refs, "reference_run").select(*keys, F.col("_rr").alias("re"), F.col("_ri").alias("im"))
    d = combine_signals(states, expected, keys, sign=-1)
    return d.filter((F.abs("re") > tol) | (F.abs("im") > tol))


# ---------------------------------------------------------------- jobs over the service tables

def _finals(spark: SparkSession, base: str) -> DataFrame:
    return cut_lineage(finals(read_table(spark, base, "amplitudes")))


def operator_expectations(spark: SparkSession, base: str) -> DataFrame:
    return expectations(_finals(spark, base), run_catalog_of(spark, base), read_table(spark, base, "operator_cells"))


def qubit_reduced_states(spark: SparkSession, base: str) -> DataFrame:
    return reduced_states(_finals(spark, base), run_catalog_of(spark, base))


def state_differences(spark: SparkSession, base: str) -> DataFrame:
    return differences(_finals(spark, base), read_table(spark, base, "runs"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATES = [V.PROGRAMS, V.STATUS, V.CATALOG, V.AMPLITUDES]

OPERATOR_EXPECTATIONS_SQL = V.sql(_STATES + ["""
ops AS (SELECT op_id, max(qubits) AS q FROM operator_cells GROUP BY op_id),
v AS (SELECT f.run_id, c.qubits, f.basis, f.re, f.im FROM finals f JOIN catalog c USING (run_id)),
pairs AS (SELECT DISTINCT run_id, op_id FROM v JOIN ops ON v.qubits = ops.q),
terms AS (SELECT p.run_id, p.op_id, m.re * b.re - m.im * b.im AS xr, m.re * b.im + m.im * b.re AS xi, a.re AS ar, a.im AS ai
          FROM pairs p JOIN operator_cells m USING (op_id) JOIN v b ON b.run_id = p.run_id AND b.basis = m.col
          JOIN v a ON a.run_id = p.run_id AND a.basis = m.row)"""], """
SELECT p.run_id, p.op_id, coalesce(sum(ar * xr + ai * xi), 0) AS re, coalesce(sum(ar * xi - ai * xr), 0) AS im
FROM pairs p LEFT JOIN terms t ON t.run_id = p.run_id AND t.op_id = p.op_id GROUP BY p.run_id, p.op_id""")

QUBIT_REDUCED_STATES_SQL = V.sql(_STATES + ["""
v AS (SELECT f.run_id, f.basis, f.re, f.im, unnest(range(c.qubits)) AS q FROM finals f JOIN catalog c USING (run_id)),
d AS (SELECT run_id, q, sum(CASE WHEN (basis >> q) & 1 = 0 THEN re * re + im * im ELSE 0 END) AS p0,
             sum(CASE WHEN (basis >> q) & 1 = 1 THEN re * re + im * im ELSE 0 END) AS p1 FROM v GROUP BY ALL),
o AS (SELECT a.run_id, a.q, sum(a.re * b.re + a.im * b.im) AS x, sum(a.im * b.re - a.re * b.im) AS y
      FROM v a JOIN v b ON a.run_id = b.run_id AND a.q = b.q AND b.basis = a.basis + (1::BIGINT << a.q)
      WHERE (a.basis >> a.q) & 1 = 0 GROUP BY ALL),
r AS (SELECT d.run_id, CAST(d.q AS INTEGER) AS qubit, p0, p1, coalesce(x, 0.0) AS x, coalesce(y, 0.0) AS y
      FROM d LEFT JOIN o ON d.run_id = o.run_id AND d.q = o.q)"""], """
SELECT run_id, qubit, [[{'re': p0, 'im': 0.0::DOUBLE}, {'re': x, 'im': y}], [{'re': x, 'im': -y}, {'re': p1, 'im': 0.0::DOUBLE}]] AS rho,
       p0 * p0 + p1 * p1 + 2 * (x * x + y * y) AS purity FROM r""")

STATE_DIFFERENCES_SQL = V.sql([V.AMPLITUDES, """
f AS (SELECT r.program_id, x.run_id, x.basis, x.re, x.im FROM finals x JOIN runs r USING (run_id)),
c AS (SELECT * FROM (SELECT DISTINCT program_id, run_id FROM f) JOIN (SELECT program_id, min(run_id) AS reference_run FROM f GROUP BY ALL)
      USING (program_id) WHERE run_id <> reference_run),
s AS (SELECT c.run_id, sum(b.re * a.re + b.im * a.im) AS sr, sum(b.re * a.im - b.im * a.re) AS si
      FROM c JOIN f a ON a.run_id = c.run_id JOIN f b ON b.run_id = c.reference_run AND b.basis = a.basis GROUP BY c.run_id),
u AS (SELECT c.run_id, c.reference_run, CASE WHEN sqrt(sr * sr + si * si) > 1e-12 THEN sr / sqrt(sr * sr + si * si) ELSE 1 END AS ur,
             CASE WHEN sqrt(sr * sr + si * si) > 1e-12 THEN si / sqrt(sr * sr + si * si) ELSE 0 END AS ui FROM c LEFT JOIN s USING (run_id)),
bases AS (SELECT u.*, f.basis FROM u JOIN f ON f.run_id = u.run_id UNION SELECT u.*, f.basis FROM u JOIN f ON f.run_id = u.reference_run),
d AS (SELECT k.run_id, k.reference_run, k.basis,
             coalesce(a.re * ur + a.im * ui, 0) - coalesce(b.re, 0) AS re, coalesce(a.im * ur - a.re * ui, 0) - coalesce(b.im, 0) AS im
      FROM bases k LEFT JOIN f a ON a.run_id = k.run_id AND a.basis = k.basis
      LEFT JOIN f b ON b.run_id = k.reference_run AND b.basis = k.basis)"""],
    "SELECT run_id, reference_run, basis, re, im FROM d WHERE abs(re) > 1e-9 OR abs(im) > 1e-9")
