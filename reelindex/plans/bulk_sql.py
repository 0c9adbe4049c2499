"""DuckDB reference queries for the bulk jobs that don't depend on strict JSON parsing."""

from reelindex.plans.sync_sql import PENDING_CHANGES, rebuilt_documents_sql

CHANGED_DOCUMENTS = rebuilt_documents_sql(PENDING_CHANGES)

LOST_UPDATE_AUDIT = """
    WITH actions AS (SELECT DISTINCT action_id, doc_id, built_at FROM bulk_actions)
    SELECT this.*, earlier.action_id AS newer_action_id, earlier.built_at AS newer_built_at,
        this.action_id = (SELECT max(action_id) FROM actions WHERE doc_id = this.doc_id) AS is_last
    FROM actions this JOIN actions earlier
        ON earlier.doc_id = this.doc_id AND earlier.action_id < this.action_id AND earlier.built_at > this.built_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY this.action_id ORDER BY earlier.built_at DESC, earlier.action_id DESC
    )"""
