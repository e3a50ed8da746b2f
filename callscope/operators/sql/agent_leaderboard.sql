-- The agent scorecard with positions by calls, most first.
SELECT CAST(row_number() OVER (ORDER BY calls DESC, agent_name) AS INTEGER) AS position, * FROM @agent_scorecard@
