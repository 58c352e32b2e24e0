-- uses: judged_responses
SELECT feed, verdict, count(*) AS responses,
       coalesce(sum(len(payload)) FILTER (verdict = 'ok'), 0)::BIGINT AS records,
       max(fetched_at) AS last_fetched_at
FROM judged_responses GROUP BY 1, 2
