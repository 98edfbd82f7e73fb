"""Multi-step jobs with side effects: loads, cycle replays, validate-gate-publish, reports,
and the table store they write to."""
