SELECT event_id, message FROM {{_mixed_verdicts}}
