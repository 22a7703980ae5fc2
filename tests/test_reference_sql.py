"""Every job with a reference SQL statement must equal it, on clean and on dirty tables."""

import pytest

from ketframe.plans import calibration, circuits, devices, gates, models, observables, operators, outcomes, runs, states, waits
from ketframe.sources import archive, erasure, programs
from tests.compare import diff, duck
from tests.conftest import data_dir

CASES = [
    (programs.load_programs, programs.VALID_PROGRAMS_SQL),
    (circuits.parse_instructions, circuits.PARSE_INSTRUCTIONS_SQL),
    (circuits.instruction_quarantine, circuits.INSTRUCTION_QUARANTINE_SQL),
    (circuits.resolve_instructions, circuits.RESOLVE_INSTRUCTIONS_SQL),
    (circuits.canonical_program_text, circuits.CANONICAL_PROGRAM_TEXT_SQL),
    (circuits.duplicate_program_sources, circuits.DUPLICATE_PROGRAM_SOURCES_SQL),
    (circuits.program_gate_counts, circuits.PROGRAM_GATE_COUNTS_SQL),
    (circuits.circuit_depth, circuits.CIRCUIT_DEPTH_SQL),
    (circuits.qubit_usage_mask, circuits.QUBIT_USAGE_MASK_SQL),
    (circuits.idle_qubits, circuits.IDLE_QUBITS_SQL),
    (circuits.qubit_interaction_graph, circuits.QUBIT_INTERACTION_GRAPH_SQL),
    (circuits.interaction_components, circuits.INTERACTION_COMPONENTS_SQL),
    (circuits.program_opcode_vectors, circuits.PROGRAM_OPCODE_VECTORS_SQL),
    (circuits.opcode_transitions, circuits.OPCODE_TRANSITIONS_SQL),
    (circuits.opcode_markov_forecast, circuits.OPCODE_MARKOV_FORECAST_SQL),
    (circuits.near_duplicate_programs, circuits.NEAR_DUPLICATE_PROGRAMS_SQL),
    (gates.gate_catalog_validation, gates.GATE_CATALOG_VALIDATION_SQL),
    (gates.gate_matrix_cells, gates.GATE_MATRIX_CELLS_SQL),
    (runs.run_status_current, runs.RUN_STATUS_CURRENT_SQL),
    (runs.run_catalog, runs.RUN_CATALOG_SQL),
    (runs.run_durations, runs.RUN_DURATIONS_SQL),
    (runs.run_transition_check, runs.RUN_TRANSITION_CHECK_SQL),
    (runs.failure_reasons, runs.FAILURE_REASONS_SQL),
    (runs.failure_rate_by_backend_week, runs.FAILURE_RATE_BY_BACKEND_WEEK_SQL),
    (runs.orphan_runs, runs.ORPHAN_RUNS_SQL),
    (runs.backend_daily_usage, runs.BACKEND_DAILY_USAGE_SQL),
    (runs.owner_usage, runs.OWNER_USAGE_SQL),
    (runs.top_programs_by_runs, runs.TOP_PROGRAMS_BY_RUNS_SQL),
    (runs.owner_sessions, runs.OWNER_SESSIONS_SQL),
    (runs.daily_active_owners_approx, runs.DAILY_ACTIVE_OWNERS_SQL),
    (runs.submission_daily_cycle, runs.SUBMISSION_DAILY_CYCLE_SQL),
    (runs.backend_hourly_profile, runs.BACKEND_HOURLY_PROFILE_SQL),
    (outcomes.ingest_shots, outcomes.INGEST_SHOTS_SQL),
    (outcomes.outcome_counts, outcomes.OUTCOME_COUNTS_SQL),
    (outcomes.outcome_distribution, outcomes.OUTCOME_DISTRIBUTION_SQL),
    (outcomes.marginal_distribution, outcomes.MARGINAL_DISTRIBUTION_SQL),
    (outcomes.outcomes_to_physical, outcomes.OUTCOMES_TO_PHYSICAL_SQL),
    (outcomes.qubit_expectations, outcomes.QUBIT_EXPECTATIONS_SQL),
    (outcomes.pair_correlations, outcomes.PAIR_CORRELATIONS_SQL),
    (outcomes.outcome_entropy, outcomes.OUTCOME_ENTROPY_SQL),
    (outcomes.top_outcomes_per_run, outcomes.TOP_OUTCOMES_PER_RUN_SQL),
    (outcomes.run_completeness, outcomes.RUN_COMPLETENESS_SQL),
    (outcomes.outcome_histogram_arrays, outcomes.OUTCOME_HISTOGRAM_ARRAYS_SQL),
    (outcomes.program_outcome_totals, outcomes.PROGRAM_OUTCOME_TOTALS_SQL),
    (outcomes.distinct_outcomes_approx, outcomes.DISTINCT_OUTCOMES_SQL),
    (outcomes.frequent_outcomes_approx, outcomes.FREQUENT_OUTCOMES_SQL),
    (calibration.calibration_asof, calibration.CALIBRATION_ASOF_SQL),
    (calibration.calibration_daily, calibration.CALIBRATION_DAILY_SQL),
    (calibration.calibration_outliers, calibration.CALIBRATION_OUTLIERS_SQL),
    (calibration.calibration_missing_qubits, calibration.CALIBRATION_MISSING_QUBITS_SQL),
    (calibration.calibration_cycles, calibration.CALIBRATION_CYCLES_SQL),
    (calibration.assignment_fidelity_trend, calibration.ASSIGNMENT_FIDELITY_TREND_SQL),
    (states.clean_amplitudes_job, states.CLEAN_AMPLITUDES_SQL),
    (states.final_states, states.FINAL_STATES_SQL),
    (states.state_norm_check, states.STATE_NORM_CHECK_SQL),
    (states.state_to_array, states.STATE_TO_ARRAY_SQL),
    (states.normalize_global_phase, states.NORMALIZE_GLOBAL_PHASE_SQL),
    (states.step_overlaps, states.STEP_OVERLAPS_SQL),
    (states.same_program_state_agreement, states.SAME_PROGRAM_STATE_AGREEMENT_SQL),
    (states.statevector_distribution, states.STATEVECTOR_DISTRIBUTION_SQL),
    (states.hardware_vs_ideal_tvd, states.HARDWARE_VS_IDEAL_TVD_SQL),
    (states.heavy_output_probability, states.HEAVY_OUTPUT_PROBABILITY_SQL),
    (states.backend_fidelity_leaderboard, states.BACKEND_FIDELITY_LEADERBOARD_SQL),
    (states.stack_distributions, states.STACK_DISTRIBUTIONS_SQL),
    (operators.operator_validation, operators.OPERATOR_VALIDATION_SQL),
    (operators.operator_sparsity, operators.OPERATOR_SPARSITY_SQL),
    (operators.apply_operator, operators.APPLY_OPERATOR_SQL),
    (operators.propagate_operators, operators.PROPAGATE_OPERATORS_SQL),
    (operators.compose_operators, operators.COMPOSE_OPERATORS_SQL),
    (operators.apply_gate_to_states, operators.APPLY_GATE_TO_STATES_SQL),
    (models.run_features, models.RUN_FEATURES_SQL),
    (devices.calibration_staleness, devices.CALIBRATION_STALENESS_SQL),
    (devices.backend_utilization, devices.BACKEND_UTILIZATION_SQL),
    (devices.shot_drift_within_run, devices.SHOT_DRIFT_WITHIN_RUN_SQL),
    (devices.program_backend_ranking, devices.PROGRAM_BACKEND_RANKING_SQL),
    (observables.operator_expectations, observables.OPERATOR_EXPECTATIONS_SQL),
    (observables.qubit_reduced_states, observables.QUBIT_REDUCED_STATES_SQL),
    (observables.state_differences, observables.STATE_DIFFERENCES_SQL),
    (archive.archive_old_shots, archive.ARCHIVE_OLD_SHOTS_SQL),
    (devices.repeat_run_agreement, devices.REPEAT_RUN_AGREEMENT_SQL),
    (waits.queue_wait_survival, waits.QUEUE_WAIT_SURVIVAL_SQL),
    (erasure.erase_owner, erasure.ERASE_OWNER_SQL),
]

_CONNECTIONS = {}


def _con(name):
    if name not in _CONNECTIONS:
        _CONNECTIONS[name] = duck(data_dir(name))
    return _CONNECTIONS[name]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference(spark, job, sql, tables):
    base = data_dir(tables)
    problem = diff(job(spark, base), _con(tables), sql)
    assert problem is None, problem
