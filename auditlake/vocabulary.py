"""Constants shared by event bus producers and consumers."""

# Event types handled by the audit consumer.
HANDLED_TYPES = (
    "RegulatoryUpdate",
    "LawFetched",
    "SpecGenerated",
    "SpecUpdated",
    "SpecRequested",
    "AuditStarted",
    "AuditCompleted",
    "ViolationFound",
    "ScanRequested",
    "DocumentUploaded",
    "ComplianceCheck",
    "GapIdentified",
    "ReviewRequested",
    "WorkflowStarted",
    "WorkflowComplete",
    "ValidationStatus",
)
REGULATORY_TYPES = ("RegulatoryUpdate", "LawFetched")
SPEC_TYPES = ("SpecGenerated", "SpecUpdated")
AUDIT_TYPES = ("AuditStarted", "AuditCompleted")
FINDING_TYPES = ("ViolationFound", "GapIdentified")

# Documented platforms and workflow statuses. Other values are reported but never rejected.
PLATFORMS = ("scraper", "code", "scan", "review")
WORKFLOW_STATUSES = ("started", "in_progress", "completed", "failed")
OPEN_STATUSES = ("started", "in_progress")

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
HIGH_SEVERITIES = ("HIGH", "CRITICAL")

# Payload fields read by the event bus, mapping each column name to its dotted JSON path.
PAYLOAD_FIELDS = {
    "workspace_id": "workspace_id",
    "framework": "jurisdiction.framework",
    "region": "jurisdiction.region",
    "severity": "risk_context.change_severity",
}
