SELECT unnest([
    'RegulatoryUpdate', 'LawFetched', 'SpecGenerated', 'SpecUpdated', 'SpecRequested',
    'AuditStarted', 'AuditCompleted', 'ViolationFound', 'ScanRequested', 'DocumentUploaded',
    'ComplianceCheck', 'GapIdentified', 'ReviewRequested', 'WorkflowStarted', 'WorkflowComplete',
    'ValidationStatus'
]) AS event_type
