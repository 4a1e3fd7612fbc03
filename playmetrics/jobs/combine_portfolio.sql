-- Accounts new per member game, counted once per day across the portfolio.
WITH fs AS (
  SELECT game_code, id, MIN(CAST(log_date AS DATE)) AS f FROM (
    SELECT game_code, id, log_date FROM activity_log
    UNION ALL SELECT game_code, id, log_date FROM account_history WHERE kind = 'login') u
  WHERE id IS NOT NULL AND game_code IN ('lotusgate', 'ironkite') GROUP BY ALL)
SELECT 'portfolio_a' AS portfolio, id, f AS reg_date, COUNT(DISTINCT game_code) AS member_games
FROM fs WHERE f BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' GROUP BY ALL
