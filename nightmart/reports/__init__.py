"""Reports on doctors, payments, moods, content and users.

Unlike the fact tables, reports deduplicate records. Engagements have no id, so they are not
deduplicated. Soft-deleted rows are always included, and labels are grouped without normalization.
"""
