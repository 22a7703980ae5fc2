"""Reference definitions in DuckDB SQL, shared by the per-job reference queries.

Each job module keeps a ``*_SQL`` constant stating, in plain SQL over the
raw tables, what the job returns; the tests run it on DuckDB and compare it
with the Spark result.  These are the common building blocks (valid
programs, instruction lines, the usable gate library, current run status,
the run catalog, valid shots and outcome counts), written independently of
the Spark code.
"""

from __future__ import annotations

WS_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def trimmed(x: str) -> str:
    return WS_TRIM.format(x=x)


def utc_day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def monday(day: str) -> str:
    return f"({day} - CAST(isodow({day}) - 1 AS INTEGER))"


INSTRUCTION = r"([A-Za-z0-9_]+)\s*:\s*([-+]?[0-9]+(?:\s*,\s*[-+]?[0-9]+)*)"

PROGRAMS = f"""
prog_dedup AS (SELECT DISTINCT program_id, owner, submitted_at, qubits, measurements, source FROM programs),
prog_top AS (
  SELECT * FROM (SELECT *, max(submitted_at) OVER (PARTITION BY program_id) AS latest FROM prog_dedup)
  WHERE submitted_at = latest),
prog_latest AS (SELECT *, count(*) OVER (PARTITION BY program_id) AS ties FROM prog_top),
prog_valid AS (
  SELECT program_id, lower({trimmed('owner')}) AS owner, submitted_at, qubits, measurements,
         CAST(len(measurements) AS INTEGER) AS width, source
  FROM prog_latest
  WHERE ties = 1 AND source IS NOT NULL AND NOT regexp_full_match(source, '\\s*')
    AND qubits IS NOT NULL AND qubits BETWEEN 1 AND 63
    AND measurements IS NOT NULL AND len(measurements) > 0
    AND list_bool_and(list_transform(measurements, lambda x: coalesce(x >= 0 AND x < qubits, false)))
    AND len(list_distinct(measurements)) = len(measurements))"""

LINES = f"""
prog_split AS (SELECT program_id, qubits, string_split_regex(source, '\\r\\n|\\r|\\n') AS parts FROM prog_valid),
prog_steps AS (SELECT program_id, qubits, parts, unnest(generate_series(1, len(parts))) AS step FROM prog_split),
prog_lines AS (
  SELECT program_id, qubits, CAST(step AS INTEGER) AS step,
         {trimmed("regexp_replace(" + trimmed("parts[step]") + ", ';$', '')")} AS line
  FROM prog_steps),
kept_lines AS (
  SELECT *, regexp_full_match(line, '{INSTRUCTION}') AS is_instr FROM prog_lines
  WHERE line <> '' AND NOT starts_with(line, '--') AND NOT starts_with(line, '#')),
parsed_lines AS (
  SELECT *,
    CASE WHEN is_instr THEN upper(regexp_extract(line, '{INSTRUCTION}', 1)) END AS opcode,
    CASE WHEN is_instr THEN list_transform(string_split_regex(regexp_extract(line, '{INSTRUCTION}', 2), '\\s*,\\s*'),
                                           lambda x: TRY_CAST(x AS BIGINT)) END AS largs
  FROM kept_lines)"""

LIBRARY = f"""
lib_usable AS (
  SELECT upper({trimmed('opcode')}) AS okey, opcode, arity, matrix FROM gate_library
  WHERE arity BETWEEN 0 AND 20 AND len(matrix) = (1 << arity)
    AND list_bool_and(list_transform(matrix, lambda r: coalesce(len(r) = (1 << arity), false)))
    AND NOT list_bool_or(list_transform(matrix, lambda r: list_bool_or(list_transform(r,
            lambda c: c IS NULL OR c.re IS NULL OR c.im IS NULL))))),
lib_keys AS (SELECT upper({trimmed('opcode')}) AS okey, list(DISTINCT arity) AS arities FROM gate_library GROUP BY 1),
lib_matches AS (SELECT okey, arity, count(*) AS matches FROM lib_usable GROUP BY ALL)"""

CLASSIFIED = """
line_reasons AS (
  SELECT p.*,
    CASE WHEN NOT is_instr THEN 'syntax'
         WHEN k.okey IS NULL THEN 'unknown_opcode'
         WHEN NOT list_contains(k.arities, CAST(len(largs) AS INTEGER)) THEN 'arity'
         WHEN list_bool_or(list_transform(largs, lambda x: x IS NULL OR x < 0 OR x >= qubits)) THEN 'out_of_range'
         WHEN len(list_distinct(largs)) <> len(largs) THEN 'repeated_qubit'
         WHEN coalesce(m.matches, 0) <> 1 THEN 'unusable_gate' END AS reason
  FROM parsed_lines p LEFT JOIN lib_keys k ON p.opcode = k.okey
  LEFT JOIN lib_matches m ON p.opcode = m.okey AND len(p.largs) = m.arity),
runnable AS (
  SELECT r.program_id, r.step, r.opcode, list_transform(r.largs, lambda x: CAST(x AS INTEGER)) AS args, u.arity, u.matrix
  FROM line_reasons r JOIN lib_usable u ON r.opcode = u.okey AND len(r.largs) = u.arity
  WHERE r.reason IS NULL)"""

STATUS = f"""
log_d AS (SELECT DISTINCT run_id, seq, lower({trimmed('status')}) AS status, logged_at, detail FROM run_log),
status_cur AS (
  SELECT run_id, arg_max(status, seq) AS status, arg_max(logged_at, seq) AS logged_at,
         count(DISTINCT seq) AS n_changes, min_by(logged_at, seq) FILTER (WHERE status = 'queued') AS queued_at
  FROM log_d GROUP BY run_id)"""

CATALOG = """
catalog AS (
  SELECT r.run_id, r.program_id, p.owner, r.backend,
         CASE WHEN starts_with(r.backend, 'qpu-') THEN 'hardware' ELSE 'simulator' END AS kind,
         r.shots, p.qubits, p.measurements, p.width, s.status, r.submitted_at
  FROM runs r JOIN prog_valid p USING (program_id) LEFT JOIN status_cur s USING (run_id))"""

SHOTS = """
shots_d AS (SELECT DISTINCT run_id, shot, outcome, measured_at FROM shots),
valid_shots AS (
  SELECT s.run_id, s.shot, s.outcome, s.measured_at FROM shots_d s JOIN catalog c USING (run_id)
  WHERE s.outcome IS NOT NULL AND s.outcome >= 0 AND (s.outcome >> c.width) = 0),
counts AS (
  SELECT run_id, outcome, count(*) AS shots, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
  FROM valid_shots GROUP BY run_id, outcome)"""

AMPLITUDES = """
amp_d AS (SELECT DISTINCT run_id, step, basis, re, im FROM amplitudes),
bad_states AS (SELECT DISTINCT run_id, step FROM amp_d WHERE re IS NULL OR im IS NULL),
valid_states AS (SELECT DISTINCT run_id, step FROM amp_d ANTI JOIN bad_states USING (run_id, step)),
clean AS (
  SELECT a.* FROM amp_d a JOIN valid_states v USING (run_id, step) WHERE NOT (a.re = 0 AND a.im = 0)),
last_state AS (SELECT run_id, max(step) AS step, count(*) AS dumps FROM valid_states GROUP BY run_id),
finals AS (SELECT c.run_id, c.step, c.basis, c.re, c.im, l.dumps FROM clean c JOIN last_state l USING (run_id, step))"""

CALIBRATIONS = """
cal AS (SELECT DISTINCT backend, qubit, measured_at, p01, p10, t1_us, t2_us FROM calibrations)"""


GATE_STATUS = f"""
lib_all AS (SELECT opcode, arity, matrix, count(*) OVER (PARTITION BY upper({trimmed('opcode')})) AS dup FROM gate_library),
lib_shape AS (
  SELECT *, coalesce(arity BETWEEN 0 AND 20 AND len(matrix) = (1 << arity)
              AND list_bool_and(list_transform(matrix, lambda r: coalesce(len(r) = (1 << arity), false))), false) AS shape_ok,
         coalesce(list_bool_or(list_transform(matrix, lambda r: r IS NULL OR list_bool_or(list_transform(r,
              lambda c: c IS NULL OR c.re IS NULL OR c.im IS NULL)))), false) AS has_null FROM lib_all),
lib_rows AS (SELECT opcode, matrix, unnest(range(len(matrix))) AS i FROM lib_shape WHERE shape_ok AND NOT has_null),
lib_cells AS (SELECT opcode, i, j, matrix[i + 1][j + 1].re AS re, matrix[i + 1][j + 1].im AS im
              FROM (SELECT opcode, matrix, i, unnest(range(len(matrix[i + 1]))) AS j FROM lib_rows)),
lib_gram AS (
  SELECT a.opcode, a.j AS gi_, b.j AS gj_, sum(a.re * b.re + a.im * b.im) AS gr, sum(a.re * b.im - a.im * b.re) AS gim
  FROM lib_cells a JOIN lib_cells b ON a.opcode = b.opcode AND a.i = b.i GROUP BY ALL),
lib_unitary AS (
  SELECT opcode, bool_and(abs(gr - CASE WHEN gi_ = gj_ THEN 1.0 ELSE 0.0 END) <= 1e-9 AND abs(gim) <= 1e-9) AS unitary
  FROM lib_gram GROUP BY opcode),
lib_status AS (
  SELECT s.opcode, s.arity, CASE WHEN dup > 1 THEN 'duplicate' WHEN NOT shape_ok THEN 'bad_shape'
                                 WHEN has_null THEN 'null_value' WHEN NOT u.unitary THEN 'not_unitary' ELSE 'ok' END AS status
  FROM lib_shape s LEFT JOIN lib_unitary u USING (opcode))"""


def sql(ctes: list[str], body: str) -> str:
    """``WITH`` the given fragments, then ``body``."""
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n" + body
