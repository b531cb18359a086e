"""Jobs: canonical entities, normalizers, marts, release extracts and reconciliation."""
