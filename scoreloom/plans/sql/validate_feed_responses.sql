-- uses: judged_responses
SELECT fetch_id, feed, verdict, CASE WHEN verdict = 'ok' THEN len(payload) END::INTEGER AS records
FROM judged_responses
