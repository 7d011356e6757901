"""The catalogue of runnable jobs, by name, for the command line.

Every job is a function of (spark, source folder) that returns a DataFrame;
jobs that store results (exports, loads, streams) return what they stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bdxlake.plans import (
    batch,
    callers,
    claim_jobs,
    contract_jobs,
    data_checks,
    export_jobs,
    facet_jobs,
    finance,
    history,
    listings,
    load_jobs,
    month_end,
    name_repairs,
    request_jobs,
)
from bdxlake.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # contract page and register
    "contract_page": contract_jobs.active_reserved_page,
    "contract_page_count": contract_jobs.active_reserved_count,
    "contract_page_search": contract_jobs.open_claims_search_page,
    "contract_page_coverholder": contract_jobs.coverholder_page,
    "contract_status_filter": contract_jobs.inactive_contracts,
    "contract_search": contract_jobs.pattern_search,
    "contract_search_indexed": contract_jobs.indexed_search,
    "register_dedupe": contract_jobs.register_dedupe,
    "bdx_key_status": contract_jobs.bdx_key_status,
    "register_with_status": contract_jobs.register_with_status,
    "reserved_closed_keys": contract_jobs.reserved_closed_keys,
    "claim_row_flags": contract_jobs.claim_row_flags,
    "contract_keys": contract_jobs.contract_keys,
    "contracts_in_scope": contract_jobs.lead_contracts_in_scope,
    "claims_in_scope": contract_jobs.lead_claims_in_scope,
    # facets
    "filter_facets_admin": facet_jobs.facets_admin,
    "filter_facets_tpa": facet_jobs.facets_tpa,
    "own_role_facet": facet_jobs.own_role_facet_job,
    "contract_periods": facet_jobs.contract_periods_job,
    "party_facet": facet_jobs.party_facet_job,
    "value_facets": facet_jobs.value_facets_job,
    # requests
    "explode_request_values": request_jobs.explode_values,
    "request_date_ranges": request_jobs.date_ranges,
    "request_validation": request_jobs.validation,
    "export_column_order": request_jobs.column_order,
    "request_flag_labels": request_jobs.flag_labels,
    "party_aliases": request_jobs.party_aliases,
    "entitled_sections": request_jobs.entitled_sections,
    "export_scope_sections": request_jobs.export_scope_sections,
    "facet_scope_sections": request_jobs.facet_scope_sections,
    "export_request_batch": batch.export_request_batch,
    "read_export_by_request": batch.exports_by_request,
    "export_flag_screen_by_request": batch.export_flag_screen,
    # claim rows and parties
    "umr_filter": claim_jobs.umr_filter,
    "period_filter": claim_jobs.period_filter,
    "modified_range_filter": claim_jobs.modified_range_filter,
    "canonical_coverholder": claim_jobs.canonical_coverholder,
    "canonical_tpa": claim_jobs.canonical_tpa,
    "claim_underwriters": claim_jobs.claim_underwriters,
    "lead_underwritten_sections": claim_jobs.lead_underwritten_sections,
    "lead_follow_filter": claim_jobs.follow_rows,
    "party_row_filter": claim_jobs.party_row_filter,
    # exports, billing and files
    "claim_export": export_jobs.claim_export,
    "export_combined": export_jobs.export_combined,
    "export_combined_by_broker": export_jobs.export_combined_by_broker,
    "export_by_section_no": export_jobs.export_by_section_no,
    "export_by_lloyds_cat_code": export_jobs.export_by_lloyds_cat_code,
    "export_by_bdx_key": export_jobs.export_by_bdx_key,
    "export_by_umr_rc_cc_sn": export_jobs.export_by_umr_rc_cc_sn,
    "export_by_umr_rc_cc": export_jobs.export_by_umr_rc_cc,
    "export_by_umr_risk_code": export_jobs.export_by_umr_risk_code,
    "export_by_umr_cat_code": export_jobs.export_by_umr_cat_code,
    "export_by_umr": export_jobs.export_by_umr,
    "export_by_tpa": export_jobs.export_by_tpa,
    "export_by_coverholder": export_jobs.export_by_coverholder,
    "export_by_underwriter": export_jobs.export_by_underwriter,
    "export_combined_by_underwriter": export_jobs.export_combined_by_underwriter,
    "export_combined_by_coverholder": export_jobs.export_combined_by_coverholder,
    "write_export_files": export_jobs.write_export_files,
    "file_manifest": export_jobs.file_manifest,
    "export_file_names": export_jobs.export_file_names,
    "file_numbers": export_jobs.file_numbers_job,
    "distinct_export_rows": export_jobs.distinct_export_rows_job,
    "anchor_month": export_jobs.anchor_month_job,
    "matched_transactions": export_jobs.matched_transactions,
    "current_month_sum": export_jobs.current_month_sum,
    "previous_month_sum": export_jobs.previous_month_sum,
    "export_balances": export_jobs.export_balances,
    # data quality
    "claim_integrity_flags": export_jobs.claim_integrity_flags,
    "flag_group_labels": export_jobs.flag_group_labels,
    "flag_filter": export_jobs.flag_filter,
    "flag_label_counts": export_jobs.flag_label_counts,
    "unchecked_claim_rows": data_checks.unchecked_claim_rows,
    "integrity_rule_counts": data_checks.integrity_rule_counts,
    "critical_flag_model": data_checks.critical_flag_scores,
    # checks and operations views
    "stored_key_check": data_checks.stored_key_check,
    "unregistered_claim_keys": data_checks.unregistered_claim_keys,
    "party_reference_check": data_checks.party_reference_check,
    "party_root_resolution": data_checks.party_root_resolution,
    "redelivered_claim_rows": data_checks.redelivered_claim_rows,
    "late_claim_rows": data_checks.late_claim_rows,
    "billing_without_claims": data_checks.billing_without_claims,
    "broker_claim_counts": data_checks.broker_claim_counts,
    "approx_claims_per_umr": data_checks.approx_claims_per_umr,
    "billing_amount_quantiles": data_checks.billing_amount_quantiles,
    "monthly_billing_balances": data_checks.monthly_billing_balances,
    "incurred_development": data_checks.incurred_development,
    # loading and streams
    "ingest_claim_rows": load_jobs.ingest,
    "claim_rows_upsert": load_jobs.upsert,
    "claim_updates_stream_merge": streams.claim_updates_stream_merge,
    "billing_stream_balances": streams.billing_stream_balances,
    "contract_status_stream": streams.contract_status_stream,
    "contract_status_after_corrections": streams.corrected_contract_status,
    "flag_label_stream": streams.flag_label_stream,
    # callers and listings
    "contract_page_with_total": contract_jobs.inactive_reserved_page_with_total,
    "contract_page_sorted_by_reserve": contract_jobs.contracts_by_reserve,
    "contract_page_continued": contract_jobs.contracts_by_reserve_continued,
    "facet_scope_with_empty_selection": facet_jobs.facets_without_coverholders,
    "facets_at_every_step": facet_jobs.facets_at_every_step,
    "facets_for_every_caller": callers.facets_for_every_caller,
    "party_access_audit": callers.party_access_audit,
    "reserve_movement": listings.reserve_movement,
    "missing_listings": listings.missing_listings,
    "reports_to_reissue": listings.reports_to_reissue,
    "claim_version_history": history.claim_version_history,
    "close_reporting_month": month_end.close_reporting_month,
    "paid_against_billed": finance.paid_against_billed,
    "paid_carry_forward_breaks": finance.paid_carry_forward_breaks,
    "portfolio_position": finance.portfolio_position,
    "party_name_repairs": name_repairs.party_name_repairs,
}
