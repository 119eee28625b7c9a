"""Each query with a reference SQL statement returns the same rows as DuckDB, on two table sets."""

from __future__ import annotations

import os

import pytest

from redress.operators import answers, summaries
from redress.plans import api, complaints, dashboard, documents, models, reports
from redress.streaming import documents as stream_documents
from tests.compare import assert_same_rows

CASES = [
    (reports.top_companies_page, reports.TOP_COMPANIES_SQL),
    (reports.top_issues_page, reports.TOP_ISSUES_SQL),
    (reports.monthly_trend_report, reports.MONTHLY_TREND_SQL),
    (reports.response_timeliness_report, reports.RESPONSE_TIMELINESS_SQL),
    (reports.summary_stats_report, reports.SUMMARY_STATS_SQL),
    (reports.on_time_rate_report, reports.ON_TIME_RATE_SQL),
    (reports.timeliness_labels_report, reports.TIMELINESS_LABELS_SQL),
    (reports.company_share_of_total_report, reports.COMPANY_SHARE_OF_TOTAL_SQL),
    (reports.issue_ratio_to_max_report, reports.ISSUE_RATIO_TO_MAX_SQL),
    (reports.state_summary_report, reports.STATE_SUMMARY_SQL),
    (reports.company_on_time_rates_report, reports.COMPANY_ON_TIME_RATES_SQL),
    (reports.company_monthly_trend_report, reports.COMPANY_MONTHLY_TREND_SQL),
    (dashboard.dashboard_snapshot_job, dashboard.DASHBOARD_SNAPSHOT_SQL),
    (api.ranking_page_requests_job, api.RANKING_PAGE_REQUESTS_SQL),
    (complaints.clean_narratives_job, complaints.CLEAN_NARRATIVES_SQL),
    (complaints.eligible_narratives_job, complaints.ELIGIBLE_NARRATIVES_SQL),
    (complaints.truncate_narrative_bytes_job, complaints.TRUNCATE_NARRATIVE_BYTES_SQL),
    (complaints.first_narratives_job, complaints.FIRST_NARRATIVES_SQL),
    (complaints.narrative_previews_job, complaints.NARRATIVE_PREVIEWS_SQL),
    (complaints.company_narratives_job, complaints.COMPANY_NARRATIVES_SQL),
    (complaints.company_context_job, complaints.COMPANY_CONTEXT_SQL),
    (complaints.duplicate_complaint_ids_job, complaints.DUPLICATE_COMPLAINT_IDS_SQL),
    (complaints.company_complaints_lookup, complaints.COMPANY_COMPLAINTS_SQL),
    (complaints.latest_narrative_sentiment_job, complaints.LATEST_NARRATIVE_SENTIMENT_SQL),
    (complaints.sentiment_breakdown_job, complaints.SENTIMENT_BREAKDOWN_SQL),
    (complaints.sentiment_with_complaints_job, complaints.SENTIMENT_WITH_COMPLAINTS_SQL),
    (complaints.unscored_narratives_job, complaints.UNSCORED_NARRATIVES_SQL),
    (complaints.orphan_sentiment_rows_job, complaints.ORPHAN_SENTIMENT_ROWS_SQL),
    (complaints.monthly_sentiment_trend_job, complaints.MONTHLY_SENTIMENT_TREND_SQL),
    (complaints.company_sentiment_profile_job, complaints.COMPANY_SENTIMENT_PROFILE_SQL),
    (documents.ocr_line_text_job, documents.OCR_LINE_TEXT_SQL),
    (documents.blank_document_routing_job, documents.BLANK_DOCUMENT_ROUTING_SQL),
    (models.classification_report_job, models.CLASSIFICATION_REPORT_SQL),
    (documents.document_intake_job, documents.DOCUMENT_INTAKE_SQL),
    (documents.object_keys_job, documents.OBJECT_KEYS_SQL),
    (documents.filename_collisions_job, documents.FILENAME_COLLISIONS_SQL),
    (documents.failed_document_results_job, documents.FAILED_DOCUMENT_RESULTS_SQL),
    (documents.upload_rejection_summary_job, documents.UPLOAD_REJECTION_SUMMARY_SQL),
    (documents.decode_upload_payloads_job, documents.DECODE_UPLOAD_PAYLOADS_SQL),
    (documents.unpack_upload_envelopes_job, documents.UNPACK_UPLOAD_ENVELOPES_SQL),
    (documents.sanitize_filenames_job, documents.SANITIZE_FILENAMES_SQL),
    (documents.land_accepted_uploads_job, documents.LAND_ACCEPTED_UPLOADS_SQL),
    (documents.text_file_blocks_job, documents.TEXT_FILE_BLOCKS_SQL),
    (documents.document_sentiment_job, documents.DOCUMENT_SENTIMENT_SQL),
    (documents.flatten_document_scores_job, documents.FLATTEN_DOCUMENT_SCORES_SQL),
    (documents.latest_document_results_job, documents.LATEST_DOCUMENT_RESULTS_SQL),
    (documents.document_sentiment_breakdown_job, documents.DOCUMENT_SENTIMENT_BREAKDOWN_SQL),
    (complaints.complaint_sentiment_job, complaints.COMPLAINT_SENTIMENT_JOB_SQL),
    (api.document_status_checks_job, api.DOCUMENT_STATUS_CHECKS_SQL),
    (api.ranking_page_walk_job, api.RANKING_PAGE_WALK_SQL),
    (complaints.narrative_length_report_job, complaints.NARRATIVE_LENGTH_REPORT_SQL),
    (complaints.company_summaries_job, summaries.COMPANY_SUMMARIES_SQL),
    (documents.document_summaries_job, documents.DOCUMENT_SUMMARIES_SQL),
    (api.company_summary_requests_job, api.COMPANY_SUMMARY_REQUESTS_SQL),
    (documents.document_analysis_job, documents.DOCUMENT_ANALYSIS_SQL),
    (stream_documents.document_result_stream_job, documents.DOCUMENT_RESULT_STREAM_SQL),
    (documents.document_result_files_job, documents.DOCUMENT_RESULT_FILES_SQL),
    (reports.company_complaint_surges_report, reports.COMPANY_COMPLAINT_SURGES_SQL),
    (complaints.sentiment_method_agreement_job, complaints.SENTIMENT_METHOD_AGREEMENT_SQL),
    (complaints.complaint_profile_job, complaints.COMPLAINT_PROFILE_SQL),
    (models.collect_model_answers_job, answers.CURRENT_ANSWERS_SQL),
    (models.current_company_summaries_job, answers.CURRENT_SUMMARIES_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = os.path.join(data_root, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
