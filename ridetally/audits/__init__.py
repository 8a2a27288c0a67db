"""Data quality audits: feed data loss, changes between file versions, and table reconciliation."""
