-- uses: current_details
SELECT DISTINCT match_id, epoch_ms(start_date) AS start_time,
       competitors[1].name AS home, competitors[2].name AS away,
       scores[1].value AS home_score, scores[2].value AS away_score,
       CASE WHEN home_score > away_score THEN home WHEN home_score < away_score THEN away END AS winner
FROM match_list JOIN current_details ON id = match_id
WHERE games > 0 AND len(competitors) = 2 AND len(scores) = 2 AND home <> away
  AND home_score IS NOT NULL AND away_score IS NOT NULL
