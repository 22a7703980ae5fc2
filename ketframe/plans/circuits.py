"""Programs as data: instructions, quarantine, canonical text and circuit metrics.

A program's source is split into numbered lines with ``posexplode`` and
matched against the instruction form with a Java regex.  Instructions are
attached to the gate library (a fixed-size dimension, broadcast).  Per
program metrics that are sequential by nature (circuit depth, connected
qubit groups) run as one ``aggregate`` over the program's instruction list
inside the JVM: a group is one program, bounded by its own length, however
skewed owners or submissions are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ketframe.functions import bits as B
from ketframe.functions.gate_pairs import GatePairs
from ketframe.functions.text import norm_code, strip
from ketframe.functions.timeutil import utc_date, week_start
from ketframe.operators.flags import pack_flags, unpack_flags
from ketframe.operators.linalg import cut_lineage, propagate
from ketframe.operators.records import LINE_BREAK, extract_records, ordered_concat, resolve_codes, split_records
from ketframe.plans import reference_views as V
from ketframe.plans.gates import usable_library, validate_library
from ketframe.plans.runs import run_catalog_of
from ketframe.sources.programs import valid_programs
from ketframe.sources.tables import read_table

INSTRUCTION = r"^([A-Za-z0-9_]+)\s*:\s*([-+]?[0-9]+(?:\s*,\s*[-+]?[0-9]+)*)$"
ARG_SEP = r"\s*,\s*"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


# ---------------------------------------------------------------- parsing

def program_lines(programs: DataFrame) -> DataFrame:
    """Non-blank, non-comment lines: ``program_id, qubits, step, line``.

    Lines are numbered from 1 over every line of the source (LF, CRLF or
    CR), then trimmed, a final ';' dropped, and blank or comment lines
    (``--``, ``#``) skipped without renumbering.
    """
    lines = split_records(programs.select("program_id", "qubits", "source"), ["program_id", "qubits"], "source",
                          LINE_BREAK, step="step", record="_raw")
    cleaned = strip(F.regexp_replace(strip(F.col("_raw")), ";$", ""))
    out = lines.select("program_id", "qubits", "step", cleaned.alias("line"))
    return out.filter((F.col("line") != "") & ~F.col("line").startswith("--") & ~F.col("line").startswith("#"))


def _with_instruction(lines: DataFrame) -> DataFrame:
    is_instr = F.col("line").rlike(INSTRUCTION)
    raw = F.split(F.regexp_extract("line", INSTRUCTION, 2), ARG_SEP)
    return lines.withColumns({
        "_instr": is_instr,
        "opcode": F.when(is_instr, F.upper(F.regexp_extract("line", INSTRUCTION, 1))),
        "_args": F.when(is_instr, F.transform(raw, lambda a: a.try_cast("long"))),
    })


def _int_args(c):
    return F.transform(c, lambda x: F.when(x.between(INT_MIN, INT_MAX), x.cast("int")))


def parse_programs(programs: DataFrame) -> DataFrame:
    """Instruction rows ``program_id, step, opcode, args`` of valid programs."""
    rec = extract_records(program_lines(programs), ["program_id"], "line", INSTRUCTION, ARG_SEP,
                          name="opcode", keep=["step"], oversized="null")
    return rec.select("program_id", "step", F.upper("opcode").alias("opcode"), "args")


def _library_keys(library: DataFrame) -> DataFrame:
    """Per normalized opcode: the arities of its library rows, and one entry per usable row in ``_usable``."""
    every = library.select(norm_code("opcode").alias("opcode_key"), "arity", F.lit(False).alias("_ok"))
    usable = usable_library(library).select("opcode_key", "arity", F.lit(True).alias("_ok"))
    return every.union(usable).groupBy("opcode_key").agg(
        F.collect_set("arity").alias("_arities"), F.collect_list(F.when(F.col("_ok"), F.col("arity"))).alias("_usable"))


def classify_lines(programs: DataFrame, library: DataFrame) -> DataFrame:
    """Every kept line with its failure ``reason`` (NULL when it can run)."""
    p = _with_instruction(program_lines(programs))
    lib = F.broadcast(_library_keys(library))
    j = p.join(lib, p["opcode"] == lib["opcode_key"], "left")
    a = F.col("_args")
    reason = (F.when(~F.col("_instr"), "syntax")
              .when(F.col("_arities").isNull(), "unknown_opcode")
              .when(~F.array_contains(F.col("_arities"), F.size(a)), "arity")
              .when(F.exists(a, lambda x: x.isNull() | (x < 0) | (x >= F.col("qubits"))), "out_of_range")
              .when(F.size(F.array_distinct(a)) != F.size(a), "repeated_qubit")
              .when(F.size(F.filter("_usable", lambda n: n == F.size(a))) != 1, "unusable_gate"))
    return j.withColumn("reason", reason)


def quarantine_lines(programs: DataFrame, library: DataFrame) -> DataFrame:
    c = classify_lines(programs, library)
    return c.filter(F.col("reason").isNotNull()).select("program_id", "step", "line", "reason")


def resolve(programs: DataFrame, library: DataFrame) -> DataFrame:
    """Runnable instructions with the library's arity and matrix.

    Runnable: no quarantine reason applies, so exactly one usable library
    row matches the opcode and the number of arguments.
    """
    c = (classify_lines(programs, library).filter(F.col("reason").isNull())
         .select("program_id", "step", "opcode", "_args", F.size("_args").alias("arity")))
    u = usable_library(library).select(F.col("opcode_key").alias("opcode"), "arity", "matrix")
    j = resolve_codes(c, F.broadcast(u), ["opcode", "arity"], unknown="drop")  # the library has a fixed size
    return j.select("program_id", "step", "opcode", _int_args(F.col("_args")).alias("args"), "arity", "matrix")


def _inputs(spark: SparkSession, base: str):
    return valid_programs(read_table(spark, base, "programs")), read_table(spark, base, "gate_library")


def runnable(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    return resolve(progs, lib)


# ---------------------------------------------------------------- canonical text and duplicates

def _entry(opcode, args):
    return F.concat(opcode, F.lit(": "), F.array_join(F.transform(args, lambda x: x.cast("string")), ","), F.lit(";"))


def canonical_text(instr: DataFrame) -> DataFrame:
    """Per program, its runnable instructions as canonical text in step order."""
    e = instr.select("program_id", "step", _entry(F.col("opcode"), F.col("args")).alias("entry"))
    return ordered_concat(e, ["program_id"], ["step"], "entry", "\n", out="text", count="n_instructions")


def duplicate_groups(texts: DataFrame, programs: DataFrame) -> DataFrame:
    """Programs sharing canonical text, qubits and measurements with another one.

    Groups are counted with a partial aggregation and joined back, so one
    huge group of repeated submissions never lands in a single task.
    """
    key = ["text", "qubits", "measurements"]
    t = texts.join(programs.select("program_id", "qubits", "measurements"), "program_id")
    t = t.withColumn("_h", F.xxhash64(*key))
    g = (t.groupBy("_h", *key).agg(F.min("program_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
         .filter(F.col("group_size") > 1))
    return t.join(g, ["_h", *key]).select("program_id", "group_id", "group_size")


# ---------------------------------------------------------------- counts and structure

def gate_counts(instr: DataFrame) -> DataFrame:
    per_op = instr.groupBy("program_id", "opcode", "arity").agg(F.count(F.lit(1)).alias("n"))
    summary = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("opcode", "n"))),
                                       lambda e: F.concat(e["opcode"], F.lit("="), e["n"].cast("string"))), ",")
    return per_op.groupBy("program_id").agg(
        F.sum("n").alias("instructions"),
        F.sum(F.when(F.col("arity") == 1, F.col("n")).otherwise(0)).alias("one_qubit"),
        F.sum(F.when(F.col("arity") == 2, F.col("n")).otherwise(0)).alias("two_qubit"),
        F.sum(F.when(F.col("arity") >= 3, F.col("n")).otherwise(0)).alias("multi_qubit"),
        F.countDistinct("opcode").alias("distinct_opcodes"),
        summary.alias("opcode_summary"),
    )


def _layers(instrs, n_qubits):
    """Depth of a step-ordered array of argument lists on ``n_qubits`` qubits."""
    start = F.struct(F.array_repeat(F.lit(0), n_qubits).alias("lv"), F.lit(0).alias("depth"))

    def step(acc, args):
        layer = F.coalesce(F.array_max(F.transform(args, lambda q: F.get(acc["lv"], q))), F.lit(0)) + 1
        lv = F.transform(acc["lv"], lambda v, q: F.when(F.array_contains(args, q), layer).otherwise(v))
        return F.struct(lv.alias("lv"), F.greatest(acc["depth"], layer).alias("depth"))

    return F.aggregate(instrs, start, step, lambda acc: acc["depth"])


def depth(instr: DataFrame, programs: DataFrame) -> DataFrame:
    """Circuit depth and two-qubit depth per program with a runnable instruction."""
    q = programs.select("program_id", "qubits")
    g = (instr.groupBy("program_id")
         .agg(F.array_sort(F.collect_list(F.struct("step", "args", "arity"))).alias("_i"))
         .join(q, "program_id"))
    all_args = F.transform("_i", lambda e: e["args"])
    multi = F.transform(F.filter("_i", lambda e: e["arity"] >= 2), lambda e: e["args"])
    return g.select("program_id", _layers(all_args, F.col("qubits")).cast("int").alias("depth"),
                    _layers(multi, F.col("qubits")).cast("int").alias("two_qubit_depth"))


def gate_pairs(library: DataFrame) -> GatePairs:
    """The matrices of the gate library, a fixed-size dimension, ready to find cancelling instructions."""
    rows = usable_library(library).select("opcode_key", "arity", "matrix").collect()
    return GatePairs({(r["opcode_key"], r["arity"]): np.array([[complex(c["re"], c["im"]) for c in row] for row in r["matrix"]]) for r in rows})


def simplify(instr: DataFrame, programs: DataFrame, pairs: GatePairs) -> DataFrame:
    """Each program without the instructions that undo each other, with its depth before and after.

    Two instructions cancel if the later one takes back the earlier, both act on the same qubits, and nothing left between
    them touches these.  A program with no instruction left has an empty text and depth 0.
    """
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def remaining(opcodes: pa.Array, args: pa.Array) -> pa.Array:
        return pa.array([pairs.remaining(o, a) for o, a in zip(opcodes.to_pylist(), args.to_pylist())], pa.list_(pa.int32()))

    g = (instr.groupBy("program_id")
         .agg(F.array_sort(F.collect_list(F.struct("step", "opcode", "args"))).alias("_i"))
         .join(programs.select("program_id", "qubits"), "program_id"))
    g = g.withColumn("_kept", remaining(F.transform("_i", lambda e: e["opcode"]), F.transform("_i", lambda e: e["args"])))
    g = g.withColumn("_left", F.transform("_kept", lambda k: F.get(F.col("_i"), k)))
    depth_of = lambda steps: _layers(F.transform(steps, lambda e: e["args"]), F.col("qubits")).cast("int")
    n = F.size("_i").cast("long")
    return g.select("program_id", n.alias("instructions"), (n - F.size("_left")).alias("removed"), depth_of("_i").alias("depth"),
                    depth_of("_left").alias("new_depth"),
                    F.array_join(F.transform("_left", lambda e: _entry(e["opcode"], e["args"])), "\n").alias("text"))


def usage_mask(instr: DataFrame, programs: DataFrame) -> DataFrame:
    """Bit mask of touched qubits for every valid program (0 when none)."""
    used = pack_flags(instr.select("program_id", F.explode("args").alias("q")), ["program_id"], "q", out="_m")
    out = programs.select("program_id").join(used, "program_id", "left")
    m = F.coalesce("_m", F.lit(0).cast("long"))
    return out.select("program_id", m.alias("mask"), B.popcount(m).alias("used"))


def idle(instr: DataFrame, programs: DataFrame) -> DataFrame:
    """Declared qubits no instruction touches, and those of them that are measured."""
    m = usage_mask(instr, programs)
    p = programs.select("program_id", "qubits", "measurements").join(m, "program_id")
    idle_q = F.filter(F.sequence(F.lit(0), F.col("qubits") - 1), lambda q: B.bit_of(F.col("mask"), q) == 0)
    p = p.withColumn("idle", idle_q)
    return p.select("program_id", "idle",
                    F.filter("idle", lambda q: F.array_contains(F.col("measurements"), q)).alias("idle_measured"))


def _pairs(args):
    return F.array_distinct(F.flatten(F.transform(args, lambda x: F.transform(
        F.filter(args, lambda y: y > x), lambda y: F.struct(x.alias("qubit_a"), y.alias("qubit_b"))))))


def interaction_graph(instr: DataFrame) -> DataFrame:
    """Per program, qubit pairs joined by instructions of arity >= 2, with counts."""
    e = instr.filter(F.col("arity") >= 2).select("program_id", F.explode(_pairs(F.col("args"))).alias("p"))
    return (e.groupBy("program_id", F.col("p.qubit_a").alias("qubit_a"), F.col("p.qubit_b").alias("qubit_b"))
            .agg(F.count(F.lit(1)).alias("weight")))


def components(graph: DataFrame, masks: DataFrame) -> DataFrame:
    """Connected groups of used qubits per program.

    Labels start as the qubit itself; each edge spreads the smaller label
    over both endpoints' groups, so after one pass over the program's edges
    every qubit carries the smallest qubit of its component.
    """
    edges = graph.groupBy("program_id").agg(F.collect_list(F.struct("qubit_a", "qubit_b")).alias("_e"))
    m = masks.filter(F.col("used") > 0).join(edges, "program_id", "left")
    start = F.sequence(F.lit(0), F.lit(B.MAX_BIT))

    def merge(lab, e):
        la, lb = F.get(lab, e["qubit_a"]), F.get(lab, e["qubit_b"])
        lo, hi = F.least(la, lb), F.greatest(la, lb)
        return F.transform(lab, lambda v: F.when(v == hi, lo).otherwise(v))

    lab = F.aggregate(F.coalesce("_e", F.array().cast("array<struct<qubit_a:int,qubit_b:int>>")), start, merge)
    rows = unpack_flags(m.withColumn("_lab", lab), ["program_id", "_lab"], "mask", B.MAX_BIT + 1, out="qubit")
    rows = rows.withColumn("component", F.get(F.col("_lab"), F.col("qubit")))
    size = rows.groupBy("program_id", "component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return rows.select("program_id", F.col("qubit").cast("int"), F.col("component").cast("int")).join(
        size, ["program_id", "component"]).select("program_id", "qubit", "component", "size")


def opcode_vocabulary(library: DataFrame) -> list[str]:
    """Sorted distinct upper-cased opcodes of library rows with status 'ok'.

    The library is a fixed-size dimension, so its vocabulary is a short
    list that can be held as a literal.
    """
    v = validate_library(library).filter(F.col("status") == "ok").select(F.upper(strip("opcode")).alias("o"))
    return sorted({r["o"] for r in v.distinct().collect()})


def opcode_vectors(instr: DataFrame, programs: DataFrame, vocab: list[str]) -> DataFrame:
    counts = instr.groupBy("program_id", "opcode").agg(F.count(F.lit(1)).alias("n"))
    m = counts.groupBy("program_id").agg(F.map_from_entries(F.collect_list(F.struct("opcode", "n"))).alias("_m"))
    p = programs.select("program_id").join(m, "program_id", "left")
    vocab_col = F.array(*[F.lit(w) for w in vocab]) if vocab else F.array().cast("array<string>")
    vec = F.transform(vocab_col, lambda w: F.coalesce(F.col("_m")[w], F.lit(0).cast("long")))
    return p.select("program_id", vec.alias("counts"))


def transitions(instr: DataFrame) -> DataFrame:
    """Probability that one opcode follows another among runnable instructions."""
    w = Window.partitionBy("program_id").orderBy("step")
    pairs = (instr.select("program_id", "step", F.col("opcode").alias("from_opcode"),
                          F.lead("opcode").over(w).alias("to_opcode"))
             .filter(F.col("to_opcode").isNotNull()))
    c = pairs.groupBy("from_opcode", "to_opcode").agg(F.count(F.lit(1)).alias("pairs"))
    tot = Window.partitionBy("from_opcode")
    return c.withColumn("p", F.col("pairs") / F.sum("pairs").over(tot))


def markov_forecast(trans: DataFrame, k: int = 5) -> DataFrame:
    """Opcode mix k instructions after each start opcode; no transitions give no rows. ``trans`` is read in every step."""
    if k < 0:
        raise ValueError("k must be >= 0")
    if trans.isEmpty():
        return trans.select(F.col("from_opcode").alias("start_opcode"), F.col("to_opcode").alias("opcode"), F.col("p").alias("weight"))
    cells = trans.select(F.lit("t").alias("name"), F.col("to_opcode").alias("row"), F.col("from_opcode").alias("col"),
                         F.col("p").alias("re"), F.lit(0.0).alias("im"))
    start = trans.select(F.col("from_opcode").alias("start_opcode")).distinct().select(
        "start_opcode", F.col("start_opcode").alias("idx"), F.lit(1.0).alias("re"), F.lit(0.0).alias("im"))
    out = propagate(start, cells, ["t"] * k, name="name", keys=["start_opcode"], idx="idx")
    return out.filter(F.col("re") > 0).select("start_opcode", F.col("idx").alias("opcode"), F.col("re").alias("weight"))


def near_duplicates(texts: DataFrame, threshold_num: int = 4, threshold_den: int = 5) -> DataFrame:
    """Program pairs whose instruction sets have Jaccard >= 4/5 but different text.

    Exact candidate generation by prefix filtering: tokens are ordered rarest
    first, and two sets with Jaccard >= t must share a token among the first
    ``n - ceil(t n) + 1`` of each.  Identical sets are collapsed first, and
    pairs are then checked exactly with integer arithmetic.  Distinct texts
    are paired before their programs, so copies never meet each other.
    """
    t, d = threshold_num, threshold_den
    # the texts feed three branches below; materialize them once instead of re-parsing every program per branch
    texts = cut_lineage(texts.select("program_id", "text"))
    tokens = F.array_sort(F.array_distinct(F.split("text", "\n")))
    text_id = F.unhex(F.sha2("text", 256)).alias("text_id")
    sets = texts.select(text_id, tokens.alias("tokens")).distinct().withColumn("set_id", F.unhex(F.sha2(F.array_join("tokens", "\n"), 256)))
    distinct_sets = sets.select("set_id", "tokens").distinct()
    tok = distinct_sets.select("set_id", F.explode("tokens").alias("token"))
    freq = tok.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = tok.join(freq, "token")
    n = F.count(F.lit(1)).over(Window.partitionBy("set_id"))
    pos = F.row_number().over(Window.partitionBy("set_id").orderBy("df", "token"))
    ranked = ranked.withColumn("_n", n).withColumn("_pos", pos)
    # prefix length n - ceil(t n / d) + 1, with ceil in integers
    plen = F.col("_n") - F.floor((F.col("_n") * t + (d - 1)) / d) + 1
    prefix = ranked.filter(F.col("_pos") <= plen).select("set_id", "token", "_n", "_pos")
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.set_id") < F.col("b.set_id")))
            .filter((F.col("b._n") * d >= F.col("a._n") * t) & (F.col("a._n") * d >= F.col("b._n") * t))
            # what is left of both sets from their first common token on must be enough
            .filter((F.least(F.col("a._n") - F.col("a._pos"), F.col("b._n") - F.col("b._pos")) + 1) * (d + t) >= (F.col("a._n") + F.col("b._n")) * t)
            .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb")).distinct())
    s = distinct_sets.select("set_id", "tokens")
    pairs = (cand.join(s.withColumnRenamed("set_id", "sa").withColumnRenamed("tokens", "ta"), "sa")
             .join(s.withColumnRenamed("set_id", "sb").withColumnRenamed("tokens", "tb"), "sb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    pairs = pairs.withColumns({"_i": inter, "_u": union}).filter(F.col("_i") * d >= F.col("_u") * t)
    # pairs of distinct sets, in both orientations, plus pairs inside one set group
    ss = pairs.select("sa", "sb", "_i", "_u")
    both = ss.unionByName(ss.select(F.col("sb").alias("sa"), F.col("sa").alias("sb"), "_i", "_u"))
    same = distinct_sets.select(F.col("set_id").alias("sa"), F.col("set_id").alias("sb"),
                                F.size("tokens").alias("_i"), F.size("tokens").alias("_u"))
    allp = both.unionByName(same)
    of_texts = (allp.join(sets.select(F.col("set_id").alias("sa"), F.col("text_id").alias("ta")), "sa")
                .join(sets.select(F.col("set_id").alias("sb"), F.col("text_id").alias("tb")), "sb").filter(F.col("ta") != F.col("tb")))
    # programs join as lists of about a thousand, so that pairs of programs are made last and never exchanged
    programs = texts.select("program_id", text_id)
    part = F.pmod(F.xxhash64("program_id"), F.floor(F.col("copies") / 1000) + 1).alias("part")
    lists = programs.join(programs.groupBy("text_id").agg(F.count("*").alias("copies")), "text_id").groupBy("text_id", part).agg(
        F.collect_list("program_id").alias("programs")).drop("part")
    out = of_texts.select("ta", "tb", "_i", "_u").join(lists.toDF("ta", "as"), "ta").join(lists.toDF("tb", "bs"), "tb")
    out = out.select("_i", "_u", "bs", F.explode("as").alias("program_a")).select("_i", "_u", "program_a", F.explode("bs").alias("program_b")).filter(
        F.col("program_a") < F.col("program_b"))
    return out.select("program_a", "program_b", (F.col("_i") / F.col("_u")).alias("jaccard"))


# ---------------------------------------------------------------- jobs over the service tables

def parse_instructions(spark: SparkSession, base: str) -> DataFrame:
    """Numbered instruction rows of every valid program."""
    progs, _ = _inputs(spark, base)
    return parse_programs(progs)


def instruction_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every program line that cannot run, with the first reason."""
    progs, lib = _inputs(spark, base)
    return quarantine_lines(progs, lib)


def resolve_instructions(spark: SparkSession, base: str) -> DataFrame:
    """Runnable instructions with arity and matrix attached."""
    return runnable(spark, base)


def canonical_program_text(spark: SparkSession, base: str) -> DataFrame:
    return canonical_text(runnable(spark, base))


def duplicate_program_sources(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    return duplicate_groups(canonical_text(resolve(progs, lib)), progs)


def program_gate_counts(spark: SparkSession, base: str) -> DataFrame:
    return gate_counts(runnable(spark, base))


def run_costs(instr: DataFrame, programs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Work billed per owner and UTC week (weeks start on Monday).

    A run is billed when its current status is 'done', for its requested
    shots.  Its program's cost comes from the runnable instructions: the
    instruction count, gates on two or more qubits, depth and two-qubit
    depth; a program without runnable instructions costs 0.  Each sum is the
    cost times shots over the owner's billed runs of the week.
    """
    per_program = gate_counts(instr).select(
        "program_id", "instructions", (F.col("two_qubit") + F.col("multi_qubit")).alias("two_qubit_gates")).join(
        depth(instr, programs), "program_id")
    billed = catalog.filter((F.col("status") == "done") & F.col("shots").isNotNull()).select(
        "run_id", "program_id", "owner", F.col("shots").cast("long").alias("shots"),
        week_start(utc_date("submitted_at")).alias("week_start"))
    j = billed.join(per_program, "program_id", "left")
    cost = {c: F.coalesce(F.col(c).cast("long"), F.lit(0)) * F.col("shots")
            for c in ("instructions", "two_qubit_gates", "depth", "two_qubit_depth")}
    return j.groupBy("owner", "week_start").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("shots").alias("shots"),
        *[F.sum(v).alias(f"{c}_shots") for c, v in cost.items()])


def run_cost(spark: SparkSession, base: str) -> DataFrame:
    """Billing report: executed circuit work per owner and week, from programs, the gate library, runs and the log."""
    progs, lib = _inputs(spark, base)
    # the runnable instructions feed both the gate counts and the depths; materialize them once
    instr = cut_lineage(resolve(progs, lib).select("program_id", "step", "opcode", "args", "arity"))
    return run_costs(instr, progs, run_catalog_of(spark, base))


def simplify_programs(spark: SparkSession, base: str) -> DataFrame:
    """Shorter programs with the same result, for their owners."""
    progs, lib = _inputs(spark, base)
    return simplify(resolve(progs, lib), progs, gate_pairs(lib))


def circuit_depth(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    return depth(resolve(progs, lib), progs)


def qubit_usage_mask(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    return usage_mask(resolve(progs, lib), progs)


def idle_qubits(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    return idle(resolve(progs, lib), progs)


def qubit_interaction_graph(spark: SparkSession, base: str) -> DataFrame:
    return interaction_graph(runnable(spark, base))


def interaction_components(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    # the instructions feed both the pair graph and the usage masks
    instr = cut_lineage(resolve(progs, lib).select("program_id", "args", "arity"))
    return components(interaction_graph(instr), usage_mask(instr, progs))


def program_opcode_vectors(spark: SparkSession, base: str) -> DataFrame:
    progs, lib = _inputs(spark, base)
    return opcode_vectors(resolve(progs, lib), progs, opcode_vocabulary(lib))


def opcode_transitions(spark: SparkSession, base: str) -> DataFrame:
    return transitions(runnable(spark, base))


def opcode_markov_forecast(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return markov_forecast(cut_lineage(transitions(runnable(spark, base))), k)  # a row per pair of opcodes


def near_duplicate_programs(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(canonical_text(runnable(spark, base)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TEXT = """
texts AS (SELECT program_id, string_agg(opcode || ': ' || array_to_string(args, ',') || ';', chr(10) ORDER BY step) AS text,
                 CAST(count(*) AS INTEGER) AS n_instructions FROM runnable GROUP BY program_id)"""
_RUNNABLE = [V.PROGRAMS, V.LINES, V.LIBRARY, V.CLASSIFIED]

PARSE_INSTRUCTIONS_SQL = V.sql([V.PROGRAMS, V.LINES], """
SELECT program_id, step, opcode, list_transform(largs, lambda x: TRY_CAST(x AS INTEGER)) AS args FROM parsed_lines WHERE is_instr""")

INSTRUCTION_QUARANTINE_SQL = V.sql(_RUNNABLE, """
SELECT program_id, step, line, reason FROM line_reasons WHERE reason IS NOT NULL""")

RESOLVE_INSTRUCTIONS_SQL = V.sql(_RUNNABLE, "SELECT program_id, step, opcode, args, arity, matrix FROM runnable")

CANONICAL_PROGRAM_TEXT_SQL = V.sql(_RUNNABLE + [_TEXT], "SELECT program_id, text, n_instructions FROM texts")

DUPLICATE_PROGRAM_SOURCES_SQL = V.sql(_RUNNABLE + [_TEXT], """
SELECT program_id, group_id, group_size FROM (
  SELECT t.program_id, min(t.program_id) OVER w AS group_id, count(*) OVER w AS group_size
  FROM texts t JOIN prog_valid p USING (program_id)
  WINDOW w AS (PARTITION BY t.text, p.qubits, p.measurements)) WHERE group_size > 1""")

PROGRAM_GATE_COUNTS_SQL = V.sql(_RUNNABLE, """
SELECT program_id, sum(n) AS instructions, sum(CASE WHEN arity = 1 THEN n ELSE 0 END) AS one_qubit,
       sum(CASE WHEN arity = 2 THEN n ELSE 0 END) AS two_qubit, sum(CASE WHEN arity >= 3 THEN n ELSE 0 END) AS multi_qubit,
       count(*) AS distinct_opcodes, string_agg(opcode || '=' || n, ',' ORDER BY opcode) AS opcode_summary
FROM (SELECT program_id, opcode, arity, count(*) AS n FROM runnable GROUP BY ALL) GROUP BY program_id""")

_USED = """
used AS (SELECT program_id, bit_or(CAST(1 AS BIGINT) << q) AS m FROM (SELECT program_id, unnest(args) AS q FROM runnable)
         GROUP BY program_id),
masks AS (SELECT p.program_id, p.qubits, p.measurements, coalesce(u.m, 0) AS mask FROM prog_valid p LEFT JOIN used u USING (program_id))"""

QUBIT_USAGE_MASK_SQL = V.sql(_RUNNABLE + [_USED], """
SELECT program_id, mask, CAST(bit_count(mask) AS INTEGER) AS used FROM masks""")

IDLE_QUBITS_SQL = V.sql(_RUNNABLE + [_USED], """
SELECT program_id, idle, list_filter(idle, lambda q: list_contains(measurements, q)) AS idle_measured FROM (
  SELECT program_id, measurements,
         list_transform(list_filter(range(qubits), lambda q: ((mask >> q) & 1) = 0), lambda q: CAST(q AS INTEGER)) AS idle
  FROM masks)""")

_GRAPH = """
ends AS (SELECT program_id, step, args, unnest(args) AS x FROM runnable WHERE arity >= 2),
pairs AS (SELECT program_id, step, x, unnest(args) AS y FROM ends),
graph AS (SELECT program_id, x AS qubit_a, y AS qubit_b, count(DISTINCT step) AS weight FROM pairs WHERE x < y GROUP BY ALL)"""

QUBIT_INTERACTION_GRAPH_SQL = V.sql(_RUNNABLE + [_GRAPH], "SELECT program_id, qubit_a, qubit_b, weight FROM graph")

INTERACTION_COMPONENTS_SQL = "WITH RECURSIVE " + V.sql(_RUNNABLE + [_GRAPH, """
nodes AS (SELECT DISTINCT program_id, unnest(args) AS q FROM runnable),
edges AS (SELECT program_id, qubit_a AS a, qubit_b AS b FROM graph UNION SELECT program_id, qubit_b, qubit_a FROM graph),
reach(program_id, q, r) AS (
  SELECT program_id, q, q FROM nodes
  UNION SELECT reach.program_id, reach.q, edges.b FROM reach JOIN edges ON edges.program_id = reach.program_id AND edges.a = reach.r),
comp AS (SELECT program_id, q, min(r) AS component FROM reach GROUP BY ALL)"""], """
SELECT program_id, CAST(q AS INTEGER) AS qubit, CAST(component AS INTEGER) AS component,
       CAST(count(*) OVER (PARTITION BY program_id, component) AS INTEGER) AS size FROM comp""")[len("WITH "):]

PROGRAM_OPCODE_VECTORS_SQL = V.sql(_RUNNABLE + [V.GATE_STATUS, """
vocab AS (SELECT DISTINCT upper(opcode) AS w FROM lib_status WHERE status = 'ok'),
per AS (SELECT program_id, opcode, count(*) AS n FROM runnable GROUP BY ALL),
grid AS (SELECT p.program_id, v.w FROM prog_valid p, vocab v)"""], """
SELECT g.program_id, list(coalesce(per.n, 0) ORDER BY g.w) AS counts
FROM grid g LEFT JOIN per ON per.program_id = g.program_id AND per.opcode = g.w GROUP BY g.program_id""")

_TRANSITIONS = """
seq_pairs AS (SELECT opcode AS from_opcode, lead(opcode) OVER (PARTITION BY program_id ORDER BY step) AS to_opcode FROM runnable),
trans AS (SELECT from_opcode, to_opcode, count(*) AS pairs, count(*) / sum(count(*)) OVER (PARTITION BY from_opcode) AS p
          FROM seq_pairs WHERE to_opcode IS NOT NULL GROUP BY from_opcode, to_opcode)"""

OPCODE_TRANSITIONS_SQL = V.sql(_RUNNABLE + [_TRANSITIONS], "SELECT from_opcode, to_opcode, pairs, p FROM trans")

_WALK = ["w0 AS (SELECT DISTINCT from_opcode AS start_opcode, from_opcode AS opcode, 1.0 AS weight FROM trans)"] + [
    f"w{i + 1} AS (SELECT w.start_opcode, t.to_opcode AS opcode, sum(w.weight * t.p) AS weight "
    f"FROM w{i} w JOIN trans t ON t.from_opcode = w.opcode GROUP BY ALL)" for i in range(5)]

OPCODE_MARKOV_FORECAST_SQL = V.sql(_RUNNABLE + [_TRANSITIONS] + _WALK,
                                   "SELECT start_opcode, opcode, weight FROM w5 WHERE weight > 0")

NEAR_DUPLICATE_PROGRAMS_SQL = V.sql(_RUNNABLE + [_TEXT, """
toks AS (SELECT DISTINCT program_id, text, unnest(string_split(text, chr(10))) AS tok FROM texts),
sizes AS (SELECT program_id, text, count(*) AS n FROM toks GROUP BY ALL),
inter AS (SELECT a.program_id AS pa, b.program_id AS pb, count(*) AS i FROM toks a JOIN toks b
          ON a.tok = b.tok AND a.program_id < b.program_id GROUP BY ALL)"""], """
SELECT pa AS program_a, pb AS program_b, i / (sa.n + sb.n - i) AS jaccard
FROM inter JOIN sizes sa ON sa.program_id = pa JOIN sizes sb ON sb.program_id = pb
WHERE 5 * i >= 4 * (sa.n + sb.n - i) AND sa.text <> sb.text""")

CIRCUIT_DEPTH_SQL = "WITH RECURSIVE " + V.sql(_RUNNABLE + ["""
ordered AS (SELECT program_id, args, arity, row_number() OVER (PARTITION BY program_id ORDER BY step) AS rn FROM runnable),
walk(program_id, rn, lv, depth, lv2, depth2) AS (
  SELECT program_id, 0, list_transform(range(qubits), lambda x: 0), 0, list_transform(range(qubits), lambda x: 0), 0
  FROM prog_valid WHERE program_id IN (SELECT program_id FROM ordered)
  UNION ALL
  SELECT program_id, rn,
         list_transform(range(len(lv)), lambda i: CASE WHEN list_contains(args, CAST(i AS INTEGER)) THEN layer ELSE lv[i + 1] END),
         greatest(depth, layer),
         CASE WHEN arity >= 2 THEN list_transform(range(len(lv2)),
              lambda i: CASE WHEN list_contains(args, CAST(i AS INTEGER)) THEN layer2 ELSE lv2[i + 1] END) ELSE lv2 END,
         CASE WHEN arity >= 2 THEN greatest(depth2, layer2) ELSE depth2 END
  FROM (SELECT w.program_id, o.rn, w.lv, w.depth, w.lv2, w.depth2, o.args, o.arity,
               1 + list_max(list_transform(o.args, lambda q: w.lv[q + 1])) AS layer,
               1 + list_max(list_transform(o.args, lambda q: w.lv2[q + 1])) AS layer2
        FROM walk w JOIN ordered o ON o.program_id = w.program_id AND o.rn = w.rn + 1))"""], """
SELECT program_id, CAST(max(depth) AS INTEGER) AS depth, CAST(max(depth2) AS INTEGER) AS two_qubit_depth
FROM walk GROUP BY program_id""")[len("WITH "):]
