"""Registry of the analyses that the CLI can run on an existing lake, with their input datasets."""

from loanstrata.models import default_model
from loanstrata.operators import profiling
from loanstrata.quality import (
    bronze_checks,
    export_checks,
    feed_checks,
    gold_checks,
    silver_checks,
    sketches,
)
from loanstrata.reports import distributions, geography, overview, slicers
from loanstrata.risk import (
    cash_flows,
    concentration,
    factors,
    losses,
    mix,
    peers,
    timing,
)
from loanstrata.servicing import restatement, statuses

# Analysis name -> (function, *input names). "typed" is silver before imputation.
ANALYSES = {
    "source_control_totals": (export_checks.control_totals, "exports"),
    "source_damaged_records": (export_checks.damaged_records, "exports"),
    "bronze_null_profile": (profiling.null_profile, "bronze"),
    "approx_distinct_profile": (profiling.distinct_profile, "bronze"),
    "parse_failure_report": (bronze_checks.parse_failures, "bronze"),
    "repeated_loan_ids": (bronze_checks.repeated_ids, "bronze"),
    "row_reconciliation": (bronze_checks.row_reconciliation, "bronze"),
    "outcome_distribution": (bronze_checks.outcome_distribution, "bronze"),
    "loan_rule_violations": (silver_checks.rule_violations, "typed", "state_regions"),
    "imputation_report": (silver_checks.imputation_report, "typed"),
    "outcome_imputation_impact": (silver_checks.outcome_imputation_impact, "typed"),
    "approx_state_quantiles": (sketches.state_quantiles, "typed"),
    "approx_frequent_titles": (sketches.frequent_titles, "silver"),
    "silver_null_profile": (profiling.null_profile, "silver"),
    "category_dictionary": (silver_checks.category_dictionary, "silver"),
    "mart_reconciliation": (gold_checks.reconcile_marts, "silver", "marts"),
    "portfolio_kpis": (overview.portfolio_kpis, "silver"),
    "period_trend": (overview.period_trend, "silver"),
    "grade_mix_pricing": (overview.grade_mix_pricing, "silver"),
    "defaulted_loan_profile": (overview.defaulted_loan_profile, "silver"),
    "funded_amount_histogram": (distributions.funded_amount_histogram, "silver"),
    "interest_rate_quantiles": (distributions.interest_rate_quantiles, "silver"),
    "risk_heatmap": (distributions.risk_heatmap, "silver"),
    "regional_rollup": (geography.regional_rollup, "silver", "state_regions"),
    "trailing_year_kpis": (geography.trailing_year_kpis, "silver"),
    "sliced_kpis": (slicers.sliced_kpis, "silver"),
    "saved_filter_kpis": (slicers.saved_filter_kpis, "silver", "filters"),
    "vintage_default_curve": (timing.vintage_default_curve, "silver"),
    "default_survival_curve": (timing.default_survival_curve, "silver"),
    "prepayment_curve": (timing.prepayment_curve, "silver"),
    "monthly_default_forecast": (timing.monthly_default_forecast, "silver"),
    "active_book_runoff": (cash_flows.active_book_runoff, "silver"),
    "realized_return_by_grade": (cash_flows.realized_return_by_grade, "silver"),
    "vintage_internal_return": (cash_flows.vintage_internal_return, "silver"),
    "active_book_expected_loss": (losses.active_book_expected_loss, "silver"),
    "largest_losses_by_state": (losses.largest_losses_by_state, "silver"),
    "recovery_rate_interval": (losses.recovery_rate_interval, "silver"),
    "zip_concentration": (concentration.zip_concentration, "silver"),
    "riskiest_segments": (concentration.riskiest_segments, "silver"),
    "income_decile_risk": (factors.income_decile_risk, "silver"),
    "score_ranking_power": (factors.score_ranking_power, "silver"),
    "attribute_information_value": (factors.attribute_information_value, "silver"),
    "risk_factor_correlations": (factors.risk_factor_correlations, "silver"),
    "loan_peer_standing": (peers.loan_peer_standing, "silver"),
    "population_stability": (mix.population_stability, "silver"),
    "state_mix_adjusted_defaults": (mix.state_mix_adjusted_defaults, "silver"),
    "constant_mix_default_rate": (mix.constant_mix_default_rate, "silver"),
    "default_model_backtest": (default_model.backtest, "silver"),
    "default_model_calibration": (default_model.calibration, "silver"),
    "feed_timeliness": (feed_checks.feed_timeliness, "feed"),
    "mart_restatement": (restatement.preview_restatement, "bronze", "feed"),
    "portfolio_as_known": (restatement.portfolio_as_known, "bronze", "feed"),
    "status_roll_rates": (statuses.status_roll_rates, "feed"),
    "eventual_default_by_status": (statuses.eventual_default_by_status, "feed"),
}
