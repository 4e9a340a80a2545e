-- The saved view of journal errors.
SELECT updated_at, extra['action'] AS action, log_level, extra['device'] AS device, message
FROM journal WHERE log_level = 'ERROR'
